"""Learnt fills and category codes: against SQL, saved and loaded, and unmoved by later rows."""

import os

import pytest

from alertlake.models import preparation as prep
from alertlake.plans import training
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_prepared_alerts_match_reference_sql(spark, data_root, tmp_path, name):
    tables = os.path.join(data_root, name)
    assert_matches(training.prepare_training_data(spark, tables, store_dir=str(tmp_path)), tables, "prepare_training_data")


def test_later_rows_get_the_saved_values(spark, tmp_path):
    schema = "id string, port int, level int, host string, proto string"
    # made-up alerts for the test
    train = [("1", 22, None, "b", None), ("2", 80, None, "a", None), ("3", None, None, "b", None), ("4", 443, None, "é", None), ("5", 25, None, None, None)]
    learnt = prep.learn_preparation(spark.createDataFrame(train, schema), ["port", "level"], ["host", "proto"])
    table = prep.preparation_table(spark, str(tmp_path))
    with pytest.raises(ValueError):
        prep.load_preparation(table)
    prep.save_preparation(table, learnt)
    later = spark.createDataFrame([("6", None, 7, None, "tcp"), ("7", 1, None, "é", None), ("8", 2, 3, "new", "")], schema)
    got = prep.load_preparation(table).apply(later).orderBy("id").collect()
    assert [tuple(r) for r in got] == [("6", 52.5, 7.0, 1, -1), ("7", 1.0, 0.0, 2, -1), ("8", 2.0, 3.0, -1, -1)]
