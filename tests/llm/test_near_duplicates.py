import itertools
import random
import re

from boundshift.llm.near_duplicates import duplicate_components


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets, group = {i: shingle_set(t, size) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in itertools.combinations(sorted(sets), 2):
        one, other = sets[a], sets[b]
        if one and other and 100 * len(one & other) >= percent * len(one | other):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_components_equal_brute_force(spark, prose):
    dice, rows = random.Random(3), []
    for family in range(12):
        words = prose(60, family).split()
        for _ in range(12):  # copies that drift away from each other
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(dice.randint(0, 4)):
                words[dice.randrange(len(words))] = "neu"
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "Ein"), (204, "ein"), (205, "ein wort"), (206, "x " * 5000), (207, "X x")]
    got = duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 2, 80)


def test_repeated_rows_null_ids_and_other_columns(spark, prose):
    rows = [(5, prose(30), "a"), (5, prose(30), "a"), (3, prose(30), "b"), (None, prose(30), "c"), (9, prose(30, 1), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.doc_id or 0, r.component_id) for r in duplicate_components(docs).collect())
    assert got == [(0, None), (3, 3), (5, 3), (5, 3), (9, 9)]
    assert duplicate_components(docs.limit(0)).count() == 0


def test_common_passage_links_only_similar_texts(spark, prose):
    """A passage in all texts puts them into the same buckets; many copies of one text differ from each other by more than the limit."""
    dice, common = random.Random(8), prose(90, 1).split()
    texts = [" ".join([*common, *prose(dice.randint(8, 40), 10 + i).split()]) for i in range(500)]
    base = prose(120, 2).split()
    for _ in range(300):
        words = list(base)
        for _ in range(dice.randint(1, 12)):
            words[dice.randrange(len(words))] = f"x{dice.randrange(10**9)}"
        texts.append(" ".join(words[: dice.choice((120, 120, 110))]))
    rows = list(enumerate(texts))
    got = duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 2, 80)
    assert 50 < len({r.component_id for r in got}) < len(texts) - 100
