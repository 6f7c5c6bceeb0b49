import random
from itertools import combinations

from corpus_pipeline import drop_near_duplicates
from tickerpulse.llm.graph import connected_components
from tickerpulse.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, shingles int, component long"


def words_of(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()


def shingles_of(text):
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Components of the exact link graph, by comparing all pairs."""
    sets = {doc_id: shingles_of(text) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in sets}
    changed = True
    links = [(a, b) for a, b in combinations(sorted(sets), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return {doc_id: (len(sets[doc_id]), root[doc_id], root[doc_id] == doc_id) for doc_id in sets}


def made_up_families(seed):
    """Texts invented for the test: copies with a few words changed, and short ones."""
    rng, rows = random.Random(seed), []
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(4000)}"
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return list(enumerate(rows))


def result(spark, rows):
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA)
    return sorted(tuple(row) for row in near_duplicates(docs).collect())


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_families(3)
    want = brute_force(rows)
    assert result(spark, rows) == [(i, *want[i]) for i, _ in rows]
    assert len({component for _, component, _ in want.values()}) < len(rows)


def test_odd_rows(spark):
    long_text = " ".join(f"v{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO\n"), (6, "one two three"),
            (7, long_text), (8, long_text + " end"), (9, "É é"), (10, "é é")]
    assert result(spark, rows) == [
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
        (6, 1, 6, True), (7, 29_996, 7, True), (8, 29_997, 7, False), (9, 1, 9, True), (10, 1, 10, True)]


def test_repeated_rows_and_empty_table(spark):
    assert result(spark, [(1, "a b c"), (1, "a b c"), (2, "a b c")]) == [
        (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert result(spark, []) == []


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    from tickerpulse.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK_ROWS", 4)
    rows = made_up_families(8)
    want = brute_force(rows)
    assert result(spark, rows) == [(i, *want[i]) for i, _ in rows]


def test_large_family_of_distinct_copies(spark, monkeypatch):
    from tickerpulse.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK_ROWS", 4)
    # invented texts: copies of one page with a word of their own, and a chain that drifts away from it
    page = [f"p{i}" for i in range(200)]
    rows = [(i, " ".join(page[:i] + [f"own{i}"] + page[i + 1:])) for i in range(40)]
    rows += [(100 + i, " ".join(page[8 * i:] + [f"new{j}" for j in range(8 * i)])) for i in range(25)]
    want = brute_force(rows)
    assert {component for _, component, _ in want.values()} == {0}
    assert result(spark, rows) == [(i, *want[i]) for i, _ in rows]


def test_texts_under_one_id_share_its_component(spark):
    rows = [(3, "a b c"), (5, "a b c"), (5, "x y z"), (9, "x y z"), (10, "q")]
    assert result(spark, rows) == [(3, 1, 3, True), (5, 1, 3, False), (5, 1, 3, False), (9, 1, 3, False),
                                   (10, 1, 10, True)]


def test_one_copy_of_every_text_stays(spark):
    rows = [(3, "a b c"), (5, "a b c"), (5, "x y z"), (9, "x y z"), (10, "q"), (10, "q"), (11, None), (11, None),
            (None, "q"), (None, "q")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA)
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(((row.doc_id or 0, row.text or "") for row in left.collect())) == [
        (0, "q"), (0, "q"), (3, "a b c"), (5, "x y z"), (10, "q"), (11, "")]


def test_components_of_chain_ring_and_hub(spark):
    chain = [(i, i + 1) for i in range(20)]
    hub = [(100, i) for i in range(101, 140)] + [(139, 99)]
    edges = chain + [(20, 0), (5, 5), (7, 8), (None, 3)] + hub
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(1, 21)] + [(i, 99) for i in range(100, 140)]
