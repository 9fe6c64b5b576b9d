"""Column expressions: text-time windows and buckets, IPv4/IPv6 parsing, risk buckets."""
