"""Growth of classes between two assessments, worked out by hand on a few made-up rows."""

from rollcall.sources.archives import class_growth


def test_class_growth_worked_example(spark):
    results = [
        ("F", "1", "Math", "200"), ("F", " 1 ", "Math", "210"), ("W", "1", "Math", "215"),  # mean 205, so 10 more
        ("F", "2", "Math", "200"), ("W", "2", "Math", "198"),  # 2 less
        ("F", "3", "Math", "190"), ("W", "3", "Math", "n/a"),  # no winter score
        ("F", "1", "Reading", "180"), ("W", "1", "Reading", "180"), ("X", "1", "Reading", "999"),
        ("F", " ", "Math", "1"), ("W", "", "Math", "9"), ("F", None, "Math", "1"), ("W", None, "Math", "9"),
    ]
    classes = [
        ("W", "North", "5A", "1"), ("W", "North", "5A", "1 "), ("W", "North", "5A", "2"), ("W", "North", "5A", "3"),
        ("W", "North", "5B", "3"), ("F", "North", "4A", "1"), ("W", "South", "5A", "2"), ("W", "South", "5A", ""), ("W", "South", "5A", None),
    ]
    results = spark.createDataFrame(results, "term_slug string, StudentID string, Subject string, Score string")
    classes = spark.createDataFrame(classes, "term_slug string, SchoolName string, ClassName string, StudentID string")
    got = {tuple(r) for r in class_growth(results, classes, "F", "W").collect()}
    assert got == {("North", "5A", "Math", 2, 4.0, 1), ("North", "5A", "Reading", 1, 0.0, 0), ("South", "5A", "Math", 1, -2.0, 0)}
    assert class_growth(results.limit(0), classes, "F", "W").count() == 0
