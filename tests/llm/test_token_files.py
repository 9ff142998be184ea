"""Token files hold the library's ids in key order, and read back exactly."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tripwise.llm import token_files


def test_files_read_back(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    texts = {i: f"text number {i}. " * (i % 7) for i in range(60)} | {60: None}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, offset int").repartition(5)
    token_files.write(df, path, f"{scratch}/ids", end_id=1)
    rows = token_files.with_checksum(token_files.read(spark, f"{scratch}/ids")).orderBy("doc_id").collect()
    start = 0
    for row, (i, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens, row.token_ids) == (i, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    file = next(f for f in os.listdir(f"{scratch}/ids") if f.endswith(".parquet"))
    group = pq.ParquetFile(f"{scratch}/ids/{file}").metadata.row_group(0)
    assert "DELTA_BINARY_PACKED" in group.column(0).encodings
    assert "RLE_DICTIONARY" in group.column(3).encodings
    assert all(group.column(i).has_column_index for i in range(3))


def test_reading_shuffles_no_ids(spark, scratch, capsys):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string"), path, f"{scratch}/ids", end_id=1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        token_files.read(spark, f"{scratch}/ids").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_no_rows(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), path, f"{scratch}/ids", end_id=1)
    assert token_files.read(spark, f"{scratch}/ids").count() == 0
