"""Secrets, mixing, sharding, quality and packing on small made-up tables."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelmark.llm import hilbert_shards, mixing, packing, secret_scan
from parcelmark.llm.ordering import with_row_key
from parcelmark.session import shared_root

KEY = "q7Zt0LxV4mWc9RbN2yKd8HsP"  # made up for the test


def test_secrets_and_where_they_stand(texts):
    # all credentials are made up for the test
    rows = [f"é password = hunter22 and {KEY} end", "AKIA" + "Q1" * 8, "token=short; ab12" + "0f" * 12, None, "", "plain words only",
            "id 123e4567-e89b-12d3-a456-426614174000", "TOKEN: 'abcdef'", "token=token:abcdefgh"]
    found = secret_scan.secret_spans(texts(rows)).orderBy("doc_id").collect()
    named = [[(secret_scan.KINDS[s["kind"]], (r["text"] or "")[s["start"]:s["end"]]) for s in r["secrets"]] for r in found]
    assert named == [[("assign", "password = hunter22"), ("entropy", KEY)], [("access", rows[1])], [("hex", "ab12" + "0f" * 12)],
                     [], [], [], [], [("assign", "TOKEN: 'abcdef")], []]
    clean = secret_scan.redacted(secret_scan.secret_spans(texts(rows))).orderBy("doc_id").collect()
    assert clean[0]["text"] == "é [secret] and [secret] end" and clean[3]["text"] is None


def test_sources_meet_their_targets(texts):
    draw = random.Random(4)
    rows = [" ".join(["w"] * draw.randrange(1, 60)) for _ in range(900)] + [None, ""]
    docs = texts(rows).selectExpr("doc_id id", "source", "size(split(text, ' ')) size").fillna(0, "size").selectExpr("id", "source", "greatest(size, 0L) size")
    quotas, planned = mixing.plan_mix(docs)
    planned = planned.toPandas()
    drawn = mixing.draw_mix(quotas, planned=mixing.plan_mix(docs)[1]).toPandas()
    assert drawn.groupby("id").size().to_dict() == planned[planned.takes > 0].set_index("id").takes.to_dict()
    assert planned.takes.max() <= 3 and planned.target.groupby(planned.source, dropna=False).first().sum() == pytest.approx(planned["size"].sum())
    taken = (planned.takes * planned["size"]).groupby(planned.source, dropna=False).sum()
    assert (abs(taken / planned.groupby("source", dropna=False).target.first() - 1) < 0.01).all()
    assert sorted(drawn.shard.unique()) == list(range(8))


def test_curve_visits_every_cell_by_single_steps():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = hilbert_shards.curve_index(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_slots_gapless(texts):
    found = hilbert_shards.curve_shards(texts(["a"] * 43), ["lang", "source"], "doc_id").toPandas()
    sizes = found.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert sizes["size"].sum() == 43 and sizes["size"].max() - sizes["size"].min() == 1
    assert (sizes["max"] + 1 == sizes["nunique"]).all()
    assert hilbert_shards.curve_shards(texts(["a"]).where("false"), ["lang"], "doc_id").count() == 0


def test_shards_by_one_column_follow_its_order(texts):
    docs = texts(["a"] * 41).withColumnsRenamed({"lang": "shard", "id": "size_cell", "text": "position"})
    found = hilbert_shards.curve_shards(docs, ["size"], "doc_id", shards=4).toPandas().sort_values("size")
    assert found.shard.is_monotonic_increasing and found.groupby("shard").size().tolist() in ([11, 10, 10, 10], [10, 10, 10, 11])
    assert set(found.columns) == {*docs.columns, "curve", "slot"} and set(found.size_cell) == {"x"} and set(found.position) == {"a"}


def test_rows_of_a_stored_table_are_numbered_without_a_copy(spark, tmp_path):
    spark.range(1000).selectExpr("nullif(id % 3, 0) doc_id", "repeat(cast(id as string), 200) text").repartition(3).write.parquet(f"{tmp_path}/docs")
    root = Path(shared_root(spark).removeprefix("file:"))
    before = {f for f in root.rglob("*") if f.is_file()}
    rows = with_row_key(spark.read.parquet(f"{tmp_path}/docs"))
    first, again = ({r["_row"]: r["text"] for r in rows.select("text", "_row").repartition(n).collect()} for n in (1, 5))
    assert first == again and len(set(first.values())) == 1000
    assert {f for f in root.rglob("*") if f.is_file()} == before


def test_packing_round_trip(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(2)
    rows = [" ".join(draw.choice(["Word", "it's", "42,", "naïve\n", "\t", ""]) for _ in range(draw.randrange(400))) for _ in range(60)] + [None, "", " ", "a  b ", "tail "]
    tokenizer, size = Tokenizer.from_file(path), 128
    found = packing.pack_documents(texts(rows), path, size).toPandas().sort_values(["doc_id", "piece"])
    for i, own in found.groupby("doc_id"):
        ids = np.array(tokenizer.encode(rows[i] or "", add_special_tokens=False).ids + [0], "<u4")
        assert own.length.sum() == len(ids) and (len(own) == 1 or len(ids) > size) and (own.length[1:] == size).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    placed = found.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= size
    assert found.sequence_id.nunique() <= -(-found.length.sum() // size) + 1
