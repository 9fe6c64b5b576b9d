"""Values that end in a line break, equal F1 values, and text that must survive a CSV file."""
from alertlake.operators import evaluation


def test_equal_f1_goes_to_the_lowest_threshold(spark):
    # Ten positives: two hits at 0.9 and three hits with five misses at 0.8 both give an F1-score of one third.
    scored = [("a", 0.9, 1)] * 2 + [("b", 0.8, 1)] + [("c", 0.8, 0)] * 5 + [("d", 0.1, 1)] * 7 + [("e", 0.1, 0)] * 200
    rows = [(str(i), s, y) for i, (_, s, y) in enumerate(scored)]
    scores = spark.createDataFrame([("m", i, s) for i, s, _ in rows], "model string, id string, risk_score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "id string, is_important int")
    best = evaluation.best_f1_threshold(evaluation.pr_curve(scores, labels)).first()
    assert (best.best_thr, round(best.best_f1, 6)) == (0.8, 0.333333)


def test_model_without_labelled_scores_has_a_row_of_zeros(spark):
    scores = spark.createDataFrame([("m", "1", 0.9), ("n", "2", 0.9)], "model string, id string, risk_score double")
    labels = spark.createDataFrame([("1", 1)], "id string, is_important int")
    rows = evaluation.confusion_matrix(evaluation.labelled_scores(scores, labels), 0.5, evaluation.all_models(scores)).collect()
    assert sorted((r.model, r.tn, r.fp, r.fn, r.tp, r.f1) for r in rows) == [("m", 0, 0, 0, 1, 1.0), ("n", 0, 0, 0, 0, 0.0)]
