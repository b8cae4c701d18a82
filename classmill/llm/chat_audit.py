"""Parse and checksum formatted conversations to verify that no text was lost or incorrectly masked."""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from classmill.llm.chat import INSTRUCT, ChatTemplate, extract_loss_text, parse_turns
from classmill.llm.rows import limit_arrow_batch_size

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_out_of_order")
ROWS_PER_BATCH = 1024


def _digest_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream sorted parts into one row per conversation, replacing ``turns`` and ``loss`` with SHA-256 digests."""
    parts = (part for batch in batches for part in batch.to_pylist())

    def hash_conversation(conversation_parts: Iterator[dict]) -> dict:
        turns_hash, loss_hash, counts = (
            sha256(),
            sha256(),
            dict.fromkeys(COUNT_COLUMNS, 0),
        )
        for part in conversation_parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
            counts = {name: counts[name] + part[name] for name in COUNT_COLUMNS}
        return (
            part
            | counts
            | {"turns": turns_hash.hexdigest(), "loss": loss_hash.hexdigest()}
        )

    digests = (
        hash_conversation(group)
        for _, group in groupby(parts, lambda part: part["conv_id"])
    )
    for rows in batched(digests, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def audit_chats(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Return one audit row per conversation, using only the output of :func:`~classmill.llm.chat.format_chats`.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. ``loss_sha256`` hashes
    the unescaped text included in the loss. Lengths are in code points. Hashing is sequential, so the rare
    multi-part conversation is streamed through a single task, one part at a time.
    """
    lines = F.transform(
        "parsed",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_cols = {
        "parsed": parse_turns(F.col("text"), template),
        "loss": extract_loss_text(F.col("segments")),
    }
    parts = formatted.withColumns(parsed_cols).select(
        *("conv_id", "first_turn", "is_last", "complete", "loss"),
        F.array_join(lines, "").alias("turns"),
        F.size("parsed").cast("long").alias("n_turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.size("out_of_order").cast("long").alias("n_out_of_order"),
    )
    is_single_part = (F.col("first_turn") == 0) & F.col("is_last")
    single_part_df = parts.where(is_single_part).withColumns(
        {name: F.sha2(name, 256) for name in ("turns", "loss")}
    )
    partitioned_df = (
        limit_arrow_batch_size(parts).where(~is_single_part).repartition("conv_id")
    )
    digest_fn = partial(_digest_parts, schema=to_arrow_schema(parts.schema))
    multi_part_df = partitioned_df.sortWithinPartitions(
        "conv_id", "first_turn"
    ).mapInArrow(digest_fn, parts.schema)
    return single_part_df.unionByName(multi_part_df).selectExpr(
        *(
            "conv_id",
            "n_turns",
            "turns AS turns_sha256",
            "loss_chars",
            "loss AS loss_sha256",
            "formatted_chars",
        ),
        *("n_out_of_order", "complete"),
    )
