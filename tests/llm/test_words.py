"""Tests for the vectorized code that runs on executors, using plain Python as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foyer.llm.exchange import Exchange, make_records
from foyer.llm.words import SLICE_BYTES, SLICE_ROWS, TokenizedTexts, iter_batch_slices
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\r\x00é\xa0😀", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    tokens = TokenizedTexts(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]

    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        tokens.data[start:end].tobytes().decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert (
        len(set(zip(expected, tokens.hashes)))
        == len(set(expected))
        == len(set(tokens.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes)) == 100


def test_slices_are_bounded_and_cover_the_batch():
    texts = pa.array(["a" * (2 * SLICE_BYTES), *[None] * (SLICE_ROWS + 1)])
    assert list(iter_batch_slices(texts)) == [
        slice(0, 1),
        slice(1, SLICE_ROWS + 1),
        slice(SLICE_ROWS + 1, SLICE_ROWS + 2),
    ]


def test_multi_stage_exchange_routes_records_to_correct_bucket(spark):
    record_dtype = np.dtype([("bucket", "u4"), ("value", "i8")])

    def map_batches(batches):
        return (
            make_records(
                record_dtype, bucket=batch[0].to_numpy() % 20, value=batch[0].to_numpy()
            )
            for batch in batches
        )

    def reduce_bucket(records):
        return pa.record_batch({"values": [sorted(records["value"].tolist())]})

    exchange = Exchange(record_dtype, buckets=20, fan_out=3)
    result_df = exchange.deliver(
        exchange.send(spark.range(1000, numPartitions=3), map_batches),
        reduce_bucket,
        "values array<long>",
    )
    assert sorted(row[0] for row in result_df.collect()) == [
        list(range(bucket, 1000, 20)) for bucket in range(20)
    ]
