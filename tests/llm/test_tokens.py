"""Token counts, ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import pytest

from revisio.llm.bpe import Merger, read_vocabulary
from revisio.llm.batch_merge import BatchMerger
from revisio.llm.bpe_codec import document_encoding_digests, frequent_words
from revisio.llm.lexicon import Lexicon, compile_lexicon
from revisio.llm.token_counts import chunk_counts, document_token_counts

LETTERS = "aab's'ts é́ΑΣσİI\x1c\x85\xa0 ñ漢🙂12٣<|endoftext|><|startoftext|>&'ll \t\nßﬁÅ"


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def texts() -> list:
    rng = random.Random(1)
    made = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    return [None, "", "  ", "the same", "the same", "<|endoftext|>x", "a" * 5000, "hello, World! " * 9000, *made]


def test_counts_ids_and_texts_equal_the_library(spark, scratch_dir, library):
    rows = texts()
    # an extra column with the name of a result
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, ids string"
                          ).write.parquet(f"{scratch_dir}/documents.parquet")
    counts = {r.doc_id: r for r in document_token_counts(spark, scratch_dir).collect()}
    digests = {r.doc_id: r for r in document_encoding_digests(spark, scratch_dir).collect()}
    for i, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (counts[i].n_tokens, digests[i].n_tokens) == (len(ids), len(ids)), text
        assert counts[i].n_bytes == len((text or "").encode()) and counts[i].over_limit == (len(ids) > 2048)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_no_documents(spark, scratch_dir, library):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_token_counts(spark, scratch_dir).count() == 0
    assert document_encoding_digests(spark, scratch_dir).count() == 0


def test_heap_and_scan_leave_the_same_symbols(library):
    merger, rng = Merger(read_vocabulary()), random.Random(2)
    for _ in range(500):
        word = "".join(rng.choice("aeinrstth") for _ in range(rng.randint(1, 40))).encode()
        assert merger.symbols(word) == [s for s in merger.merge(word)[0] if s >= 0]
    assert chunk_counts(merger)[b"the"] == 1


def test_words_merged_together_equal_each_alone(library):
    merger, rng = Merger(read_vocabulary()), random.Random(4)
    words = {"".join(rng.choices("aeinrstthéß漢", k=rng.randint(1, 45))).encode() for _ in range(3000)}
    merged = BatchMerger(merger)(words)
    assert {w: memoryview(i).cast("i").tolist() for w, i in merged.items()} == {w: merger.symbols(w) for w in words}
    assert BatchMerger(merger)([]) == BatchMerger(merger).chunks([]) == {}


def test_frequent_words_have_their_share(spark):
    texts = ["the cat " * 30 + "x" * 70, None, "the dog", " ".join(f"word{i}" for i in range(500))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = frequent_words(docs, 20)
    assert {b"the", b"cat"} <= set(found) and len(found) <= 40 and b"word7" not in found
    assert frequent_words(docs.limit(0), 20) == []


def test_lexicon_holds_exactly_its_words(tmp_path):
    rng = random.Random(3)
    entries = {bytes(rng.choices(b"abc\xc3", k=rng.randint(1, 9))): rng.choices(range(50000), k=rng.randint(1, 4))
               for _ in range(2000)}
    file = tmp_path / "lexicon.bin"
    file.write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(file))
    for word, ids in entries.items():
        assert memoryview(lexicon.get(word)).cast("i").tolist() == ids
        for other in (word[:-1], word + b"a", b""):
            assert other in entries or lexicon.get(other) is None
    # words that end alike share states
    shared = compile_lexicon({bytes([a]) + b"ending": [1] for a in range(97, 117)})
    assert len(shared) < 20 * 7 * 13
