"""Convert documents to sets of word shingles, sorted by ascending document frequency.

Sorting requires a global count for every shingle, and a corpus has about as many shingles as words.
Shingles are therefore shuffled as packed arrays of eight bytes each instead of one row per shingle:

1. Each batch of documents sends its distinct shingles to the shards that count them. Even a shingle
   that appears in every document adds only one entry per batch to its shard.
2. Each shard sums the counts and responds only for shingles that occur in multiple documents.
3. Responses are grouped by their original batch and assembled into sorted per-document sets.

A *token* is a shingle's 56-bit hash with its frequency class in the high bits, so that tokens sort
rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from deskmill.llm.arrays import (
    bounded_batches,
    combine_hashes,
    enumerate_groups,
    flatten_to_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from deskmill.llm.columns import document_key, text_or_empty

BATCH_BYTES = 4 << 20
TEXT_BYTES_PER_SHARD = 8 << 20
CLASSES_PER_DOUBLING = 3

_HASH_BITS = 56
# The shard id implies the top 8 bits of a hash, leaving 16 bits per entry for a tag: the row index
# if only one document in the batch has the shingle, else _MULTI_DOC_FLAG plus the document count.
_IMPLIED_BITS = 8
_TAG_BITS = 16
_MULTI_DOC_FLAG = 1 << 15

_RESPONSE_DTYPE = np.dtype([("token", np.uint64), ("tag", np.uint16)])
_MESSAGE_SCHEMA = "shard long, batch long, body binary"
# Batch metadata needed for assembly; it passes through the shuffle under a negative shard id.
_DOC_METADATA_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "held": pa.large_list(pa.uint64()),
    }
)


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return a unique `node` id, `doc_id`, `text_hash` and shingle set `size` for each row.

    A shingle unique to one document cannot be in any intersection, so `tokens` lists only shared
    shingles, rarest first. It is null if there are too few to reach `threshold` with any other set.
    Otherwise, two rows have the same `digest` if and only if their sets are equal.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(_IMPLIED_BITS, (text_bytes // TEXT_BYTES_PER_SHARD).bit_length())
    # Sort so that a retried task deterministically produces the same batches and node ids.
    indexed_texts = (
        texts.select("doc.*", "text")
        .sortWithinPartitions("doc_id", "text_hash")
        .withColumn("node", F.monotonically_increasing_id())
    )
    return (
        indexed_texts.mapInArrow(
            partial(_build_shard_requests, shingle_words, shard_bits), _MESSAGE_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            lambda messages: _build_shard_responses(messages, shard_bits),
            _MESSAGE_SCHEMA,
        )
        .groupBy("batch")
        .applyInArrow(
            lambda messages: _assemble_shingle_sets(messages, threshold),
            "node long, doc_id long, text_hash long, size long, tokens array<long>, digest binary",
        )
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row indices of each text's distinct shingles, sorted by hash."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_rows = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    n_words = np.bincount(word_rows, minlength=len(texts))

    # Zero-pad each text so that one with fewer than `shingle_words` words still yields a shingle.
    padded = np.zeros(len(words) + shingle_words * len(texts), np.uint64)
    padded[np.arange(len(words)) + shingle_words * word_rows] = vocab_hashes[
        words.indices.to_numpy()
    ]
    rows, positions = enumerate_groups(
        np.maximum(n_words - shingle_words + 1, n_words > 0)
    )
    starts = lengths_to_offsets(n_words + shingle_words)[rows] + positions
    hashes = padded[starts]
    for offset in range(1, shingle_words):
        hashes = combine_hashes(hashes, padded[starts + offset])
    hashes >>= 64 - _HASH_BITS

    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    is_distinct = run_start_mask(hashes) | run_start_mask(rows)
    return hashes[is_distinct], rows[is_distinct]


def _build_shard_requests(
    shingle_words: int, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text", BATCH_BYTES, _MULTI_DOC_FLAG - 1):
        batch_id = batch["node"][0].as_py()
        hashes, rows = _hash_shingles(batch["text"], shingle_words)
        hash_starts = np.flatnonzero(run_start_mask(hashes))
        doc_counts = np.diff(hash_starts, append=len(hashes))
        tags = np.where(
            doc_counts > 1, _MULTI_DOC_FLAG + doc_counts, rows[hash_starts]
        ).astype(np.uint64)
        shards = (hashes[hash_starts] >> (_HASH_BITS - shard_bits)).astype(np.int64)
        shard_starts = np.flatnonzero(run_start_mask(shards))
        bodies = _pack_binary_array(
            hashes[hash_starts] << _TAG_BITS | tags,
            np.append(shard_starts, len(shards)),
        )
        yield _build_message_batch(
            shards[shard_starts], np.full(len(shard_starts), batch_id), bodies
        )

        is_multi_doc = np.repeat(doc_counts > 1, doc_counts)
        doc_metadata = pa.record_batch(
            [
                *batch.select(["node", "doc_id", "text_hash"]).columns,
                np.bincount(rows, minlength=batch.num_rows),
                _build_sorted_lists(
                    hashes[is_multi_doc], rows[is_multi_doc], batch.num_rows
                ),
            ],
            _DOC_METADATA_SCHEMA,
        )
        yield _build_message_batch(
            [-1 - batch_id], [batch_id], [doc_metadata.serialize().to_pybytes()]
        )


def _build_shard_responses(messages: pa.Table, shard_bits: int) -> pa.Table:
    shard = messages["shard"][0].as_py()
    if shard < 0:
        return messages
    data, offsets = flatten_to_bytes(messages["body"].combine_chunks())
    entries = data.view(np.uint64)
    tags = entries.astype(np.uint16)
    hash_prefix = shard >> (shard_bits - _IMPLIED_BITS) << (_HASH_BITS - _IMPLIED_BITS)
    hashes = entries >> _TAG_BITS | np.uint64(hash_prefix)
    shingle_ids = np.unique(hashes, return_inverse=True)[1]
    doc_counts = np.bincount(
        shingle_ids, np.where(tags < _MULTI_DOC_FLAG, 1, tags - _MULTI_DOC_FLAG)
    )[shingle_ids]
    shared_indices = np.flatnonzero(doc_counts > 1)
    freq_classes = np.minimum(
        CLASSES_PER_DOUBLING * np.log2(doc_counts[shared_indices]), 127
    ).astype(np.uint64)
    responses = np.empty(len(shared_indices), _RESPONSE_DTYPE)
    responses["token"], responses["tag"] = (
        freq_classes << _HASH_BITS | hashes[shared_indices],
        tags[shared_indices],
    )
    bodies = _pack_binary_array(
        responses, np.searchsorted(shared_indices, offsets // entries.itemsize)
    )
    response_messages = messages.drop_columns("body").append_column("body", bodies)
    return response_messages.filter(pc.greater(pc.binary_length(bodies), 0))


def _assemble_shingle_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    bodies = messages.sort_by("shard")["body"].combine_chunks()
    doc_metadata = pa.ipc.read_record_batch(
        pa.py_buffer(bodies[0].as_py()), _DOC_METADATA_SCHEMA
    )
    responses = flatten_to_bytes(bodies[1:])[0].view(_RESPONSE_DTYPE)
    single_doc_responses = responses[responses["tag"] < _MULTI_DOC_FLAG]
    multi_doc_tokens = responses["token"][responses["tag"] >= _MULTI_DOC_FLAG]
    token_indices = np.searchsorted(
        multi_doc_tokens % (1 << _HASH_BITS), doc_metadata["held"].flatten().to_numpy()
    )
    tokens = np.concatenate(
        [single_doc_responses["token"], multi_doc_tokens[token_indices]]
    ).view(np.int64)
    rows = np.concatenate(
        [
            single_doc_responses["tag"],
            pc.list_parent_indices(doc_metadata["held"]).to_numpy(),
        ]
    )

    sizes = doc_metadata["size"].to_numpy()
    n_shared = np.bincount(rows, minlength=len(sizes))
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    token_lists = _build_sorted_lists(
        tokens[is_candidate[rows]], rows[is_candidate[rows]], len(sizes)
    )
    digests = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        # A set with a unique shingle cannot equal any other set, so hash its node id instead.
        content = (
            token_lists[row].values
            if n_shared[row] == sizes[row]
            else doc_metadata["node"].slice(row, 1)
        )
        digests[row] = xxh3_128_digest(
            content.to_numpy().tobytes(), seed=int(sizes[row])
        )
    token_lists = token_lists.take(pa.array(np.arange(len(sizes)), mask=~is_candidate))
    return (
        pa.table(doc_metadata.drop_columns("held"))
        .append_column("tokens", token_lists.cast(pa.list_(pa.int64())))
        .append_column("digest", pa.array(digests, pa.binary()))
    )


def _build_message_batch(shards, batches, bodies) -> pa.RecordBatch:
    return pa.record_batch({"shard": shards, "batch": batches, "body": bodies})


def _pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary element."""
    buffers = [None, pa.py_buffer((offsets * values.itemsize).astype(np.int32))]
    data = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [*buffers, data])


def _build_sorted_lists(
    values: np.ndarray, rows: np.ndarray, n_rows: int
) -> pa.LargeListArray:
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    return pa.LargeListArray.from_arrays(offsets, values[np.lexsort((values, rows))])
