"""Pack examples into training sequences under three capacity constraints.

Each sequence has a limit on tokens, segments and loss tokens (those that contribute to the loss),
making this a vector bin packing problem. The dot-product heuristic (Panigrahy et al., "Heuristics
for Vector Bin Packing", 2011) fills one sequence at a time, choosing the piece whose demand vector
best aligns with the remaining capacity. This pairs long prompts with long answers and avoids
exhausting one limit before the others.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.errors import ConfigError, DataQualityError
from gridtide.llm.batches import iter_text_slices, encode_utf8
from gridtide.llm.joins import hash_bucket
from gridtide.llm.tokens import ID_BYTES, TextEncoder, pack_ids
from gridtide.llm.word_table import once_per_worker
from gridtide.sources.snapshots import materialize
from gridtide.tuning import get_shuffle_partitions

_PIECE_SCHEMA = "start long, length long, loss_tokens long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ConfigError(f"{self} leaves no room")


def build_instruction_examples(
    turns: DataFrame, answer_role: str = "assistant"
) -> DataFrame:
    """Build instruction examples from chat turns, pairing each answer ``text`` with a ``prompt``.

    The prompt is the preceding turn, or null if that turn is missing. Rows with a null ``conv_id``
    or ``turn`` are dropped. Turns are deduplicated by keeping the maximum (role, text).
    """
    keys = ["conv_id", "turn"]
    deduped = (
        turns.dropna(subset=keys)
        .groupBy(keys)
        .agg(F.max(F.struct("role", "text")).alias("by"))
    )
    answers = deduped.filter(F.col("by.role") == answer_role).select(*keys, "by.text")
    prompts = deduped.select("conv_id", F.try_add("turn", F.lit(1)), "by.text").toDF(
        *keys, "prompt"
    )
    return answers.join(prompts, keys, "left")


def tokenize_and_split_examples(
    examples: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    keys: Sequence[str] = ("doc_id",),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each row, splitting it only if it exceeds the limits of a single sequence.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``,
    then ``eos_id``. Prompt tokens are excluded from the loss. Each output piece has the ``keys``,
    its ``start`` and ``length`` within the example's ``doc_tokens``, the number of trailing
    ``loss_tokens``, and its ``ids``.

    Null or empty text encodes to just the EOS id; long text produces multiple pieces. Every row is
    processed regardless of its keys. Other columns are ignored. Empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = pack_ids([eos_id])
    schema = StructType(
        [*examples.select(*keys).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    names = schema.names
    get_encoder = once_per_worker(
        examples.sparkSession, lambda: TextEncoder(tokenizer_json)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*key_columns, prompts), texts in iter_text_slices(
            batches, n_bytes=2 << 20
        ):
            ids = get_encoder()(prompts.to_pylist() + texts)
            pieces = [
                (row, *piece)
                for row in range(len(texts))
                for piece in _split_example(
                    ids[row], ids[len(texts) + row] + eos_bytes, limits
                )
            ]
            rows, *columns = map(pa.array, zip(*pieces, strict=True))
            yield pa.record_batch(
                [*(key.take(rows) for key in key_columns), *columns], names
            )

    text_columns = [
        encode_utf8(prompt or F.lit("")).alias("_prompt"),
        encode_utf8("text").alias("_text"),
    ]
    return examples.select(*keys, *text_columns).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    keys: Sequence[str] = ("doc_id",),
    pool_size: int = 4096,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from ``tokenize_and_split_examples``.

    Pieces are hash-partitioned into pools of about ``pool_size``, which are packed independently.
    Each pool leaves about one partially filled sequence. Ties are broken by ascending keys and
    start. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    snapshot = materialize(pieces.drop("sequence_id", "offset"))
    n_pools = max(-(-snapshot.n_rows // pool_size), 1)
    sort_keys = [*keys, "start"]
    capacity = np.array(astuple(limits))

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in sort_keys])
        demand = np.array(
            [pool["length"], np.ones(len(pool)), pool["loss_tokens"]], np.int64
        )
        sequences, offsets = place_by_dot_product(demand, capacity)
        assigned = pool.append_column(
            "sequence_id", [sequences * n_pools + key[0].as_py()]
        )
        return assigned.append_column("offset", [offsets])

    schema = StructType(
        [*snapshot.rows.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    # Pools are small but CPU-heavy; size-based coalescing would put hundreds in a single task.
    n_partitions = min(n_pools, get_shuffle_partitions(pieces.sparkSession))
    pool_id = hash_bucket(n_pools, *sort_keys)
    return (
        snapshot.rows.repartition(n_partitions, pool_id)
        .groupBy(pool_id)
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with its ``ids`` and per-segment ``lengths`` and ``loss_tokens``.

    The ids are padded to the token limit unless the token count is already a power of two.
    """
    segment = F.struct("offset", "length", "loss_tokens", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("segments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(ids, limits.tokens * ID_BYTES, F.lit(pack_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.col("segments.length").alias("lengths"),
        F.col("segments.loss_tokens").alias("loss_tokens"),
    )


def place_by_dot_product(
    demand: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin and first-dimension offset of each item (one per column of ``demand``).

    Dimensions are normalized by capacity and weighted by mean demand, so scarcer ones count more.
    """
    if (demand > capacity[:, None]).any():
        raise DataQualityError(
            "A piece exceeds the limits; cut and pack with the same ones"
        )
    normalized = demand / capacity[:, None]
    weighted = normalized * (normalized.mean(axis=1) / capacity)[:, None]
    n_items = demand.shape[1]
    bins = np.full(n_items, -1)
    offsets = np.zeros(n_items, np.int64)
    current_bin, remaining = 0, capacity
    for _ in range(n_items):
        fits = (bins < 0) & (demand <= remaining[:, None]).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            remaining = capacity
            fits = bins < 0
        item = np.where(fits, (weighted * remaining[:, None]).sum(axis=0), -1).argmax()
        bins[item], offsets[item] = current_bin, capacity[0] - remaining[0]
        remaining = remaining - demand[:, item]
    return bins, offsets


def _split_example(
    prompt: bytes, answer: bytes, limits: SequenceLimits
) -> Iterator[tuple]:
    ids = prompt + answer
    n_prompt = len(prompt) // ID_BYTES
    n_tokens = len(ids) // ID_BYTES
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt)
        end = min(start + limits.tokens, loss_start + limits.loss_tokens, n_tokens)
        piece_ids = ids[start * ID_BYTES : end * ID_BYTES]
        yield start, end - start, max(end - loss_start, 0), n_tokens, piece_ids
        start = end
