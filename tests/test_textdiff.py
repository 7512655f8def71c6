"""Token LCS diff: worked case, rebuild law on generated texts, and the Spark job."""

from __future__ import annotations

import datetime as dt
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from made_tables import write_tables
from revisio.operators.textdiff import diff_tokens, tokenize
from revisio.plans import review


def test_worked_case():
    assert diff_tokens(tokenize("a b"), tokenize("a c")) == [
        ("equal", "a"), ("equal", " "), ("remove", "b"), ("add", "c")]


def test_tokens_keep_unicode_spaces_commands_and_code_points():
    assert tokenize("\\emph{x} don't  é😀") == ["\\emph", "{", "x", "}", " ", "don't", "  ", "é", "😀"]
    assert tokenize(None) == []


_text = st.text(alphabet=st.sampled_from(list("ab c-'\\ é😀\n{}")), max_size=30)


@settings(max_examples=200, deadline=None)
@given(_text, _text)
def test_diff_rebuilds_both_texts(a, b):
    ops = diff_tokens(tokenize(a), tokenize(b))
    assert "".join(t for o, t in ops if o != "add") == a
    assert "".join(t for o, t in ops if o != "remove") == b
    equal = sum(1 for o, _ in ops if o == "equal")
    # the number of equal tokens is the LCS length: compare with a brute-force table
    x, y = tokenize(a), tokenize(b)
    lcs = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            lcs[i][j] = lcs[i + 1][j + 1] + 1 if x[i] == y[j] else max(lcs[i + 1][j], lcs[i][j + 1])
    assert equal == lcs[0][0]


def test_diff_jobs_on_table(spark, scratch_dir):
    # made-up review rows for the test
    sug = spark.createDataFrame([
        (1, "r1", "p", dt.datetime(2024, 1, 1), 1, "s1", "grammar", None, "a b", "a c", "", "", "why"),
        (2, "r1", "p", dt.datetime(2024, 1, 1), 2, "s2", "style", "", "", None, None, None, "why"),
    ], "suggestion_key long, run_id string, source_path string, generated_at timestamp, seq int, id string, "
       "category string, status string, original_text string, replacement_text string, context_before string, "
       "context_after string, rationale string")
    dec = spark.createDataFrame([], "run_id string, decided_at timestamp, publish boolean, "
                                    "decisions array<struct<id:string,status:string,replacement_text:string>>")
    base = write_tables(spark, scratch_dir, {"edit_suggestions": sug, "edit_decisions": dec})
    counts = {r.id: (r.n_equal, r.n_removed, r.n_added, r.changed) for r in review.edit_diff_counts(spark, base).collect()}
    assert counts == {"s1": (2, 1, 1, True), "s2": (0, 0, 0, False)}
    ops = [(r.pos, r.op, r.token) for r in review.edit_token_diff(spark, base).orderBy("pos").collect()]
    assert ops == [(1, "equal", "a"), (2, "equal", " "), (3, "remove", "b"), (4, "add", "c")]


def test_long_texts_fit_a_worker():
    a, b = [str(i % 97) for i in range(6000)], [str(i % 89) for i in range(6000)]
    tracemalloc.start()
    ops = diff_tokens(a, b)
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()
    assert [t for o, t in ops if o != "add"] == a and [t for o, t in ops if o != "remove"] == b
