"""Token files: exact round trips, and ids equal to the tokenizer's own."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockpulse.llm import queries, token_files, tokens

#: Made-up texts: missing, empty, white space longer than the split pattern can take, an added token's string.
TEXTS = [None, "", "It's  a\n\n test", " " * 2_000_000, "x" + "\n" * 2_000_000 + "y", "a" + " " * 5000 + "<|endoftext|>",
         "　" * 4096 + " b" + "\t" * 4097, "日本語 текст"]


def own_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_are_the_tokenizers_own():
    encode = tokens.text_encoder(*tokens.byte_level_ranks(queries.tokenizer_file()))
    for text in TEXTS:
        assert encode(text).tolist() == own_ids(text), repr(text)[:40]


@pytest.mark.parametrize("bits", [False, True])
def test_any_stretch_of_a_file_can_be_read(bits):
    rng = np.random.default_rng(4)
    parts = [rng.integers(0, 2**32, n, dtype=np.uint32) for n in (0, 1, 99, 100, 101, 1000, 0, 7)]
    writer = token_files.FileWriter(pa.string(), 100, bits)
    for i, ids in enumerate(parts):
        writer.add(None if i == 3 else str(i), ids)
    file, ids = token_files.FileReader(writer.finish() + b"\n"), np.concatenate(parts)
    assert file.documents.to_pydict() == {"doc_id": ["0", "1", "2", None, "4", "5", "6", "7"], "n_tokens": list(map(len, parts))}
    for start, stop in ((0, len(ids)), (0, 0), (99, 101), (250, 251), (1200, len(ids)), (100, 200)):
        assert (file.read(start, stop) == ids[start:stop]).all()
    with pytest.raises(ValueError):
        token_files.FileReader(b"text" + writer.finish()[4:])


@pytest.mark.parametrize("file_ids", [1, 50, 1 << 24])
def test_documents_come_back_in_order(spark, tmp_path, file_ids):
    rows = [(7 * i % 41, f"text {i} " * (i % 5), i) for i in range(41)] + [(None, "no id", 0), (3, "again", 0), (3, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int")
    token_files.write_tokens(docs, f"{tmp_path}/files", queries.tokenizer_file(), 2, file_ids=file_ids, chunk=16)
    found = sorted(token_files.read_tokens(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    at, texts = 0, []
    for row in found:
        ids = np.frombuffer(bytes(row.ids), "<u4")
        assert row.start == at and ids[-1] == 2
        at += len(ids)
        texts.append((row.doc_id, ids[:-1].tolist()))
    key = lambda x: (x[0] or -1, x[1])
    assert sorted(texts, key=key) == sorted(((i, own_ids(text)) for i, text, _ in rows), key=key)


def test_an_empty_table_gives_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id string, text string")
    token_files.write_tokens(docs, f"{tmp_path}/files", queries.tokenizer_file(), 2)
    found = token_files.read_tokens(spark, f"{tmp_path}/files", "string")
    assert found.collect() == [] and found.schema["doc_id"].dataType.simpleString() == "string"
