import pyarrow as pa

from tickerpulse.operators.lexicon_lookup import text_sums
from tickerpulse.operators.term_counting import batch_counter, terms_of


def test_a_batch_passes_on_one_row_per_corpus_and_term():
    texts = ["oil up oil", "oil", None, "the gas"]
    batch = pa.RecordBatch.from_pydict({"corpus": ["a", "a", "a", None], "text": texts})
    rows = [tuple(row.values()) for found in batch_counter(["the"])(iter([batch])) for row in found.to_pylist()]
    assert len(rows) == len(set(rows)) and set(rows) == {
        ("a", None, 0, 2), ("a", "oil", 3, 2), ("a", "up", 1, 1), ("a", "oil up", 1, 1), ("a", "up oil", 1, 1),
        (None, None, 0, 1), (None, "gas", 1, 1)}


def test_terms_do_not_depend_on_other_letters_in_the_text():
    low = "q3_results: ai-chip, 5% x up"
    assert terms_of(low, frozenset()) == [term for term in terms_of(low + " é", frozenset())]


def test_tokens_end_at_unicode_white_space_only():
    lexicon = {"good": ("word", 1.9)}
    assert text_sums("good day　(good)", lexicon)[-1] == 3
    assert text_sums("good\x1cday\ngood", lexicon)[-1] == 2
    assert text_sums("", lexicon) == (0.0, 0.0, 0.0, 0.0, 0.0, 0)
