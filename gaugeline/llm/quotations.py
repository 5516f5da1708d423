"""Reconstruct email and forum threads from quoted text, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.frames import with_prefix_max, with_prefix_sum
from gaugeline.operators.skew import salted_join
from gaugeline.sources.scratch import Materializer, materialize, scratch_tables

# Shorter sentences are too common to identify the message they were quoted from.
MIN_SENTENCE_CHARS = 16

# Matches an attribution line such as "On Monday, Kim wrote:" at any quote level, when followed by a quote.
_ATTRIBUTION = r"(?imd)^.{0,300}+(?<=:[ \t]?)(?<=\b(wrote|writes|said|schrieb|a écrit|escribió) ?:[ \t]?)(?=\n\s*+>)"
_QUOTE_PREFIX = r"^[> \t]*> ?"
_SENTENCE_BREAK = r"(?<=[.!?])\s|\n[ \t]*+\n"
_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


def build_conversations(messages: DataFrame) -> DataFrame:
    """Thread messages (`message_id`, `sent_at`, `role`, `text`) by their quotes, and strip the quoted text.

    Returns, per row: `conversation_id` (the root message's id), `position` (consecutive from 0, parents before their
    replies), `turn` (reply depth from the root), `message_id`, `parent_id`, `role`, the unquoted `text`, and
    `rendered`, the turn in chat markup.

    A line's quote level is its number of leading `>`. Each level's passage and sentences are normalized to lowercase
    letters and digits, so re-wrapped and shortened quotes still match. Each is matched to the latest earlier message
    that contains it as unquoted text. The parent is the message that accounts for most of the shallowest matched
    level, so a reply to a missing message is linked to an ancestor through the nested quote.

    Messages are ordered by `sent_at`, then id, nulls first. A message with null or empty text, or no matching quotes,
    starts a conversation. Null text is returned as an empty string, and a null role is rendered as `unknown`. Text is
    never truncated. Each input row produces one output row, including duplicates and rows without an id. Empty input
    returns no rows. Ties between candidate parents go to the latest. Other columns are ignored, regardless of name.
    """
    message_key = F.struct(
        "sent_at", F.col("message_id").alias("id"), F.xxhash64("text").alias("content")
    )
    texts = messages.select(message_key.alias("message"), "role", "text")
    parsed = materialize(_parse_messages(texts), "messages")
    with scratch_tables(messages.sparkSession, "quotations") as store:
        parents = _resolve_parents(texts, parsed, store)
        with_parents = (
            parsed.groupBy("message").count().join(parents, "message", "left")
        )
        threaded = with_parents.join(
            _find_thread_roots(parents, store), "message", "left"
        )
        threaded = store(
            threaded.withColumns(
                {"root": F.coalesce("root", "message"), "turn": F.zeroifnull("turn")}
            )
        )
        numbered = materialize(
            with_prefix_sum(
                threaded, ["root"], ["turn", "message"], F.col("count"), store
            ),
            "threads",
        )
    dup_index = F.row_number().over(Window.partitionBy("message").orderBy("role")) - 1
    return parsed.join(numbered, "message").select(
        F.col("root.id").alias("conversation_id"),
        (F.col("before") + dup_index).alias("position"),
        "turn",
        F.col("message.id").alias("message_id"),
        F.col("parent.id").alias("parent_id"),
        "role",
        "text",
        F.format_string(
            "<|%s|>\n%s<|end|>\n", F.coalesce("role", F.lit("unknown")), "text"
        ).alias("rendered"),
    )


def parse_quote_levels(text: Column | str) -> Column:
    """Split text into one struct of quote `level` and `body` per line. Attribution lines are blanked."""
    cleaned = F.regexp_replace(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n?", "\n"), _ATTRIBUTION, ""
    )
    return F.transform(
        F.split(cleaned, "\n"),
        lambda line: F.struct(
            F.length(
                F.translate(F.regexp_extract(line, _QUOTE_PREFIX, 0), " \t", "")
            ).alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX, "").alias("body"),
        ),
    )


def _with_passages(texts: DataFrame) -> DataFrame:
    """Add `passages`: one `body` per quote `level`, shallowest first, with lines from other levels left blank."""

    def build_passage(level: Column) -> Column:
        lines = F.transform(
            "lines", lambda line: F.when(line.level == level, line.body).otherwise("")
        )
        return F.struct(level.alias("level"), F.array_join(lines, "\n").alias("body"))

    with_lines = texts.withColumn("lines", parse_quote_levels("text"))
    return with_lines.withColumn(
        "passages",
        F.transform(F.array_sort(F.array_distinct("lines.level")), build_passage),
    )


def _fingerprint(level: Column, text: Column) -> Column:
    """Return a struct of `level` and the `hash` and length (`weight`) of the text's lowercased letters and digits."""
    normalized = F.array(F.regexp_replace(F.lower(text), _NOT_ALPHANUMERIC, ""))
    fingerprints = F.transform(
        normalized, lambda chars: F.struct(level, F.xxhash64(chars), F.length(chars))
    )
    return fingerprints[0].cast("struct<level: int, hash: bigint, weight: int>")


def _parse_messages(texts: DataFrame) -> DataFrame:
    """Return each `message` with its unquoted `text` and fingerprints (`prints`) of the levels that contain words."""
    unquoted_text = F.array_join(
        F.filter("passages", lambda passage: passage.level == 0).body, ""
    )
    fingerprints = F.transform(
        "passages", lambda passage: _fingerprint(passage.level, passage.body)
    )
    return _with_passages(texts).select(
        "message",
        "role",
        F.regexp_replace(
            F.btrim(unquoted_text, F.lit(" \t\n")), r"\n{3,}", "\n\n"
        ).alias("text"),
        F.filter(fingerprints, lambda fingerprint: fingerprint.weight > 0).alias(
            "prints"
        ),
    )


def _passage_fingerprints() -> Column:
    """Return each level's fingerprint, plus a double-weight one including its nested quote to disambiguate duplicates."""

    def add_context(fingerprint: Column, index: Column) -> Column:
        combined_hash = F.xxhash64(fingerprint.hash, F.get("prints", index + 1).hash)
        return fingerprint.withField("hash", combined_hash).withField(
            "weight", 2 * fingerprint.weight
        )

    return F.concat("prints", F.transform("prints", add_context))


def _resolve_parents(
    texts: DataFrame, parsed: DataFrame, store: Materializer
) -> DataFrame:
    """Resolve parents by full-quote match (the common case), falling back to matching every level and sentence."""
    with scratch_tables(parsed.sparkSession, "tracing") as temp_store:
        full_matches = store(_match_full_quotes(parsed, temp_store))
    resolved = full_matches.filter("parent IS NOT NULL")
    unresolved = full_matches.filter("parent IS NULL")
    if unresolved.isEmpty():
        return resolved
    quotations = _with_passages(texts.join(unresolved, "message", "left_semi")).select(
        "message", F.inline("passages")
    )
    passages = quotations.filter("level > 0").union(
        parsed.select("message", F.lit(0), "text")
    )
    sentences = F.transform(
        F.split("body", _SENTENCE_BREAK),
        lambda sentence: _fingerprint(F.col("level"), sentence),
    )
    long_sentences = passages.select("message", F.inline(sentences)).filter(
        F.col("weight") >= MIN_SENTENCE_CHARS
    )
    unquoted = parsed.select("message", F.inline(_passage_fingerprints())).filter(
        "level = 0"
    )
    quoted = parsed.join(unresolved, "message", "left_semi").select(
        "message", F.inline(_passage_fingerprints())
    )
    fingerprints = store(
        long_sentences.union(unquoted).union(quoted.filter("level > 0"))
    )
    return resolved.union(store(_select_parents_by_vote(fingerprints, store)))


def _find_quote_origins(fingerprints: DataFrame, store: Materializer) -> DataFrame:
    """As-of join each quoted fingerprint to its `origin`, the latest earlier message containing it as unquoted text."""
    flagged = fingerprints.withColumn("own", F.col("level") == 0)
    with_origins = with_prefix_max(
        flagged,
        ["hash"],
        ["message", "own"],
        F.when(F.col("own"), F.col("message")),
        store,
    )
    return with_origins.filter(~F.col("own")).select(
        "message", "level", "hash", "weight", F.col("before").alias("origin")
    )


def _match_full_quotes(parsed: DataFrame, store: Materializer) -> DataFrame:
    """Return each quoting `message` with the `parent` whose full text matches its shallowest quote, or null.

    Uses at most four fingerprints per message, regardless of how much thread history it quotes.
    """
    min_quote_level = F.get(F.array_remove("prints.level", 0), 0).alias("nearest")
    fingerprints = parsed.select("message", min_quote_level, "prints").select(
        "message", "nearest", F.inline(_passage_fingerprints())
    )
    origins = _find_quote_origins(
        fingerprints.filter("level IN (0, nearest)").drop("nearest"), store
    )
    best_origin = F.max_by(
        "origin", F.when(F.col("origin").isNotNull(), F.col("weight"))
    )
    return origins.groupBy("message").agg(best_origin.alias("parent"))


def _select_parents_by_vote(fingerprints: DataFrame, store: Materializer) -> DataFrame:
    """Return each `message` with its `parent`: the origin with the most weight at the shallowest matched level.

    A fingerprint also counts toward the level's earlier origins that contain it, so a later duplicate cannot outvote them.
    """
    with scratch_tables(fingerprints.sparkSession, "tracing") as temp_store:
        matches = store(
            _find_quote_origins(fingerprints, temp_store).filter(
                F.col("origin").isNotNull()
            )
        )
    origins = matches.select("message", "level", "origin").distinct()
    earlier = (
        matches.withColumnRenamed("origin", "latest")
        .join(origins, ["message", "level"])
        .filter("origin < latest")
    )
    unquoted = fingerprints.filter("level = 0").select(
        F.col("message").alias("origin"), "hash"
    )
    all_matches = matches.unionByName(
        earlier.drop("latest").join(unquoted, ["origin", "hash"], "left_semi")
    )
    votes = all_matches.groupBy("message", "level", "origin").agg(
        F.sum("weight").alias("weight")
    )
    rank_key = F.struct(-F.col("level"), "weight", "origin")
    return votes.groupBy("message").agg(F.max_by("origin", rank_key).alias("parent"))


def _find_thread_roots(parents: DataFrame, store: Materializer) -> DataFrame:
    """Find each reply's `root` and `turn` by pointer doubling, in about log n iterations for a chain of n replies.

    Each iteration materializes only the replies that were still unresolved.
    """
    pointers = parents.select(
        "message",
        F.col("parent").alias("root"),
        F.lit(1).alias("turn"),
        F.lit(False).alias("done"),
    )
    while not (unresolved := pointers.filter(~F.col("done"))).isEmpty():
        next_pointers = pointers.toDF("root", "next_root", "more_turns", "next_done")
        with scratch_tables(parents.sparkSession, "climbing") as temp_store:
            ancestor_lookup = temp_store(
                unresolved.groupBy("root").count().join(next_pointers, "root", "left")
            )
            updated = salted_join(
                unresolved, ancestor_lookup, "root", "count", "message"
            ).select(
                "message",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("turn") + F.zeroifnull("more_turns")).alias("turn"),
                F.coalesce("next_done", F.lit(True)).alias("done"),
            )
            pointers = pointers.filter("done").union(store(updated))
    return pointers.drop("done")
