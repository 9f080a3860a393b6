"""Find pairs of addresses that repeatedly co-occur as recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mailscope.operators.edges import recipient_lists
from mailscope.operators.skew import salted_join
from mailscope.scratch import stage_as_parquet
from mailscope.session import choose_partition_count

# Long recipient lists are split into chunks of about this size, so each task pairs only a few.
RECIPIENT_CHUNK_SIZE = 128


def co_recipient_pairs(
    messages: DataFrame, piece_size: int = RECIPIENT_CHUNK_SIZE
) -> DataFrame:
    """Return the pairs of addresses that are co-recipients of at least two messages.

    Returns ``email_a`` and ``email_b`` in sorted order, the number of shared ``messages``, and the
    number of distinct ``senders`` of those messages. Recipient lists are never truncated.

    Enumerating all pairs would be quadratic in the longest list. Instead, identical lists are
    deduplicated and each address is excluded from its longest message (prefix filtering;
    Chaudhuri, Ganti and Kaushik 2006). A pair with two shared messages is still generated from the
    shorter one, and a single lookup restores the one message that may be missing from its
    count. A one-off mass mailing therefore generates no pairs.
    """
    members = _explode_recipient_lists(messages)
    longest_list = F.max(struct("length", "list_id")).alias("longest")
    address_stats = stage_as_parquet(
        members.groupBy("email").agg(longest_list, count("*").alias("lists")), "longest"
    )
    is_longest_list = col("list_id") == col("longest.list_id")
    prefix_members = (
        salted_join(
            members, address_stats, ["email"], load="lists", spread_by="list_id"
        )
        .filter(~is_longest_list | (col("copies") > 1))
        .withColumn("member", struct("longest", "email"))
    )

    # Of the two members' longest lists, only the shorter one can contain both members.
    first = least("left", "right")
    second = greatest("left", "right")
    candidate_pairs = (
        _generate_pairs_by_chunk(prefix_members, piece_size)
        .select(
            first["email"].alias("other"),
            second["email"].alias("email"),
            first["longest"]["list_id"].alias("last_list"),
            "list_id",
            "src",
            "copies",
        )
        .groupBy("other", "email", "last_list", "src")
        .agg(
            F.sum(when(col("list_id") != col("last_list"), col("copies"))).alias(
                "shared"
            )
        )
    )
    last_list_members = members.select(
        col("list_id").alias("last_list"),
        "email",
        col("src").alias("last_src"),
        "copies",
    )
    in_last_list = col("last_src").isNotNull()
    is_new_sender = col("shared").isNotNull() & ~col("src").eqNullSafe(col("last_src"))
    # Both sides of this join are plain shuffles, so adaptive query execution can split skewed keys.
    return (
        candidate_pairs.join(last_list_members, ["last_list", "email"], "left")
        .groupBy(
            least("other", "email").alias("email_a"),
            greatest("other", "email").alias("email_b"),
        )
        .agg(
            (zeroifnull(F.sum("shared")) + zeroifnull(F.max("copies"))).alias(
                "messages"
            ),
            (count_if(is_new_sender) + bool_or(in_last_list).cast("bigint")).alias(
                "senders"
            ),
        )
        .filter(col("messages") >= 2)
    )


def _explode_recipient_lists(messages: DataFrame) -> DataFrame:
    """Deduplicate each sender's recipient lists and explode them to one row per address.

    ``copies`` is the number of messages that used the list.
    """
    distinct_lists = (
        recipient_lists(messages.filter(col("to_addrs").contains(",")))
        .groupBy("src", sort_array("recipients").alias("recipients"))
        .agg(F.min("msg_id").alias("list_id"), count("*").alias("copies"))
        .withColumn("length", size("recipients"))
    )
    members = distinct_lists.select(
        "list_id", "src", "copies", "length", explode("recipients").alias("email")
    )
    return stage_as_parquet(members, "members")


def _generate_pairs_by_chunk(members: DataFrame, piece_size: int) -> DataFrame:
    """Generate all ``left``/``right`` member pairs of each list, balanced across tasks."""
    chunk_count = ceil(col("length") / piece_size)
    chunks = stage_as_parquet(
        members.groupBy(
            "list_id",
            "src",
            "copies",
            chunk_count.alias("piece_count"),
            pmod(xxhash64("email"), chunk_count).alias("piece"),
        ).agg(collect_list("member").alias("members")),
        "pieces",
    )
    left_chunks = chunks.select(
        "list_id",
        "src",
        "copies",
        col("piece").alias("left_piece"),
        explode(sequence("piece", col("piece_count") - 1)).alias("right_piece"),
        col("members").alias("lefts"),
    )
    right_chunks = chunks.select(
        "list_id",
        explode(sequence(lit(0), "piece")).alias("left_piece"),
        col("piece").alias("right_piece"),
        col("members").alias("rights"),
    )
    # Pairs far outnumber the input rows, so derive the partition count from the expected pairs.
    expected_pairs = chunks.agg(
        F.sum(F.pow(size("members"), 2) * col("piece_count") / 2)
    )
    num_partitions = choose_partition_count(
        members.sparkSession, int(expected_pairs.first()[0] or 0)
    )
    join_keys = ["list_id", "left_piece", "right_piece"]
    chunk_pairs = left_chunks.repartition(num_partitions, *join_keys).join(
        right_chunks.hint("shuffle_hash"), join_keys
    )
    later_members = F.slice("rights", col("position") + 2, size("rights"))
    right_members = when(
        col("left_piece") == col("right_piece"), later_members
    ).otherwise(col("rights"))
    return chunk_pairs.select(
        "*", posexplode("lefts").alias("position", "left")
    ).select("list_id", "src", "copies", "left", explode(right_members).alias("right"))
