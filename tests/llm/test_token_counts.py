"""Cached token counts against the tokenizer libraries themselves."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers

from clickloom.llm import token_counts
from clickloom.llm.token_counts import Tokenizer, count_tokens


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TEXTS = [None, "", " ", "one text", "one text", "One  text", "<s> </s> <|endoftext|>", "ünï 中文 😀\n\n\tx", "word " * 60_000]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_the_library(spark, name):
    path = tokenizer_file(name)
    if name.endswith(".model"):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        want = [len(library.encode(t or "")) for t in TEXTS]
    else:
        library = tokenizers.Tokenizer.from_file(path)
        want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + [(None, "one text", 7), rows[3]], "doc_id long, text string, n_tokens int")
    got = count_tokens(docs, Tokenizer.read(path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(i, len((t or "").encode()), n) for (i, t, _), n in zip(rows, want)] + [(None, 8, want[3]), (3, 8, want[3])], key=str)
    assert count_tokens(docs.where("false"), Tokenizer.read(path)).count() == 0


def test_only_new_contents_are_encoded(spark, tmp_path):
    tokenizer = Tokenizer.read(tokenizer_file("piece_bpe_32k.model"))
    stored = lambda: spark.read.option("recursiveFileLookup", True).schema("digest binary, n_tokens long").parquet(str(tmp_path))
    first = spark.createDataFrame([(i, f"text {i % 10}") for i in range(3000)], "doc_id long, text string")
    want = sorted(map(tuple, count_tokens(first, tokenizer, str(tmp_path)).collect()))
    assert stored().count() == 10
    more = first.union(spark.createDataFrame([(-1, "a new text"), (-2, "text 3")], first.schema))
    got = sorted(map(tuple, count_tokens(more, tokenizer, str(tmp_path)).collect()))
    assert stored().count() == 11 and got[2:] == want and got[0][1:] == want[3][1:]
    # Counts of another version are not used.
    other = Tokenizer(tokenizer.kind, Tokenizer.read(tokenizer_file("piece_bpe_32k.model")).data)
    assert other.version == tokenizer.version != Tokenizer.read(tokenizer_file("byte_bpe_50k.json")).version
    with pytest.raises(ValueError):
        token_counts.Tokenizer.read("vocabulary.txt")
