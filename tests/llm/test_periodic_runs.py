import random

from pyspark.sql import functions as F

from boundshift.llm import periodic_runs


def plain_runs(words, least, periods):
    """Runs by trying every period at every place."""
    n, out = len(words), {}
    for q in range(1, n // periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(least, periods * q):
                out.setdefault((i, length), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in out.items())


def invented_words(dice):
    words = []
    while len(words) < dice.choice((3, 30, 120)):
        unit = [dice.choice("abcd") for _ in range(dice.randint(1, 5))]
        words += unit * dice.choice((1, 1, 2, 4, 7)) + unit[: dice.randint(0, len(unit))]
    return words


def test_same_runs_as_by_trying_every_period():
    dice = random.Random(4)
    texts = [" ".join(invented_words(dice)) for _ in range(400)]
    for least, periods in ((6, 4), (2, 2), (7, 3)):
        found = [[tuple(r.values()) for r in own["runs"]] for own in periodic_runs.searched(texts, least, periods)]
        assert found == [plain_runs(t.split(), least, periods) for t in texts]
        assert any(len(own) > 1 for own in found)


def test_long_runs_take_no_quadratic_time():
    n = 200_000
    one, lines = periodic_runs.searched(["spam " * n, "buy it now\t" * n], 6, 4)
    assert one["runs"] == [{"start": 0, "length": n, "period": 1}] and one["collapsed"] == "spam"
    assert lines["runs"] == [{"start": 0, "length": 3 * n, "period": 3}] and lines["collapsed"] == "buy it now"


def test_odd_rows_and_columns(spark):
    texts = [None, "", " \n ", "a a a a a a", "a a a a a a", "x Ab\u00a0c Ab\u00a0c Ab\u00a0c Ab\u00a0c Ab\u00a0c Ab\u00a0c y", "A a A a A a A a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("repetition", F.lit("old"))
    rows = periodic_runs.with_runs(docs).withColumn("best", periodic_runs.strongest(F.col("repetition.runs"))).orderBy("doc_id").collect()
    assert [r.repetition.n_words for r in rows] == [0, 0, 0, 6, 6, 8, 8]
    assert [r.repetition.collapsed for r in rows] == ["", "", "", "a", "a", "x Ab\u00a0c y", "A a"]
    assert [r.best and tuple(r.best) for r in rows] == [None, None, None, (0, 6, 1), (0, 6, 1), (1, 6, 1), (0, 8, 2)]
    assert periodic_runs.with_runs(docs.limit(0)).collect() == []


def test_strongest_run_has_most_periods_and_comes_first(spark):
    text = "a b a b a b a b a stop c c c c c c c c stop d d d d d d d d"
    found = periodic_runs.with_runs(spark.createDataFrame([(text,)], "text string"))
    assert tuple(found.select(periodic_runs.strongest(F.col("repetition.runs")).alias("r")).first().r) == (10, 8, 1)
