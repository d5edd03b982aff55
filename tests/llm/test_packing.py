import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hammerlot.llm import queries
from hammerlot.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from hammerlot.llm.tokens import CachingEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [*" \t\n\v\x1c\x85\xa0~'Σİ́é9.\0😀", "'s", "The", "<|endoftext|>"]


def load_tokenizer(filename):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_tokenizer(DEFAULT_TOKENIZER)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = load_tokenizer(request.param)
    return tokenizer, CachingEncoder(tokenizer.to_str())


def assert_well_packed(packed, most_padding):
    packed = packed.sort_values("offset")
    sequences = packed.groupby("sequence_id")
    assert (sequences.length.cumsum() - packed.length == packed.offset).all()
    n_tokens = sequences.length.sum()
    context_len = sequences.context.max()
    assert (n_tokens <= context_len).all() and (n_tokens == context_len)[
        context_len < 2048
    ].all()
    assert 1 - n_tokens.sum() / context_len.sum() <= most_padding


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_caching_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048]
    texts += [generate_text(rng, int(rng.lognormvariate(5, 1))) for _ in range(300)]
    packed = pack_pieces(
        tokenize_and_split(make_corpus(spark, texts)), shard_pieces=200
    )
    sequences = collect_by_id(assemble_sequences(packed), "sequence_id")

    restored_ids = {doc_id: [] for doc_id in range(len(texts))}
    for piece in packed.orderBy("start").collect():
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4")[piece.offset :][: piece.length]
        assert (
            piece.start == len(restored_ids[piece.doc_id])
            and piece.offset in sequence.offsets
        )
        restored_ids[piece.doc_id] += ids.tolist()
    assert list(restored_ids.values()) == [ids_of(text) for text in texts]
    assert_well_packed(packed.toPandas(), most_padding=0.03)


def test_sample_documents_pack_with_low_padding_and_valid_checksums(
    spark, sample_dir, ids_of
):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    ids = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    }
    packed = queries.packed_sequences(spark, sample_dir).toPandas()

    assert_well_packed(packed, most_padding=0.005)
    assert packed.groupby("doc_id").length.sum().to_dict() == {
        k: len(v) for k, v in ids.items()
    }
    for piece in packed.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(ids[piece.doc_id])


def test_long_contexts_fill_from_shorter_tiers_and_other_contexts_stay_short(spark):
    pieces = table(
        spark, "length long", [(n,) for n in (1800, 248, 900, 124, 300, 212, 7)]
    )
    packed = pack_pieces(pieces)
    assert collect_sorted_rows(
        packed, "sequence_id", "offset", "length", "context"
    ) == [
        (0, 0, 1800, 2048),
        (0, 1800, 248, 2048),
        (1, 0, 900, 1024),
        (1, 900, 124, 1024),
        (2, 0, 300, 512),
        (2, 300, 212, 512),
        (3, 0, 7, 2048),
    ]


def test_step_groups_have_one_context_length_and_balanced_attention_costs(spark):
    skewed_length_expr = "1 + int(2047 * pow(pmod(hash(id), 999) / 999, 2)) AS length"
    pieces = spark.range(4000).selectExpr(skewed_length_expr)
    packed = (
        pack_pieces(pieces, group_size=4)
        .selectExpr("*", "length * length AS cost")
        .toPandas()
    )
    costs = (
        packed.groupby(["step_group", "sequence_id"]).cost.sum().groupby("step_group")
    )

    assert (packed.groupby("step_group").context.nunique() == 1).all()
    assert costs.size().max() == 4 and (costs.size() < 4).sum() <= 3
    assert costs.mean().sum() / costs.max().sum() > 0.99


def test_packing_handles_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b", "x")] * 2 + [(None, None, "x")]
    pieces = tokenize_and_split(
        table(spark, "doc_id long, text string, length string", rows)
    )
    packed = pack_pieces(pieces.selectExpr("*", "'old' AS offset", "'mine' AS shard"))
    assert collect_sorted_rows(packed, "offset", "doc_id", "shard") == [
        (0, 1, "mine"),
        (3, 1, "mine"),
        (6, None, "mine"),
    ]
    assert pack_pieces(tokenize_and_split(make_corpus(spark, []))).isEmpty()


def test_raises_when_piece_exceeds_max_context_length(spark):
    with pytest.raises(PythonException, match="from 1 to 2048"):
        pack_pieces(table(spark, "length long", [(2049,)])).collect()


def test_shards_sharing_a_partition_are_packed_independently(spark):
    def run_packing(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        pieces = session.range(0, 600, 1, 2).selectExpr(
            "id", "1 + id * 37 % 2048 AS length"
        )
        packed = pack_pieces(pieces, shard_pieces=50)
        rows = packed.selectExpr("*", "spark_partition_id()").collect()
        return sorted(row[:-1] for row in rows), len({row[-1] for row in rows})

    (shared_rows, n_shared), (isolated_rows, n_isolated) = run_packing(2), run_packing(
        50
    )
    assert (n_shared, n_isolated) == (2, 12)
    assert shared_rows == isolated_rows and len(isolated_rows) == 600
