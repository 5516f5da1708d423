"""Detect credentials in text using fixed regex patterns and automata trained on labelled examples."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.automata import ALPHABET_SIZE, Automaton, learn_automaton
from gaugeline.llm.batches import map_slices
from gaugeline.llm.frames import sample_per_label

HARMLESS_LABEL = "harmless"
LEARNED_KIND = "format"

# Characters allowed in any token. All others are separators, which may delimit a credential or appear inside one.
_TOKEN_CHARS = frozenset(string.ascii_letters + string.digits + "+/_-")
_NON_TOKEN_CHAR = re.compile(r"[^A-Za-z0-9+/_-]")

# Matches anything that could be an assigned value, so that negative examples resemble the positive ones.
_BARE_VALUE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: a match of `regex` is a secret if its capture `group` has at least `min_chars` characters."""

    kind: str
    regex: str
    group: int
    min_chars: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 0, 16),
)


@dataclass(frozen=True)
class TokenShape:
    """Constraints on candidate credentials: alphabet, allowed first and last characters, and maximum separators."""

    run: re.Pattern
    firsts: frozenset[str]
    lasts: frozenset[str]
    max_marks: int

    @classmethod
    def of(cls, examples: list[str], min_chars: int) -> "TokenShape":
        alphabet = re.escape("".join(sorted(_TOKEN_CHARS.union(*examples))))
        return cls(
            re.compile(f"[{alphabet}]{{{max(min_chars, 1)},}}"),
            _TOKEN_CHARS.union(example[:1] for example in examples),
            _TOKEN_CHARS.union(example[-1:] for example in examples),
            max(
                (len(_NON_TOKEN_CHAR.findall(example)) for example in examples),
                default=0,
            ),
        )

    def candidates(self, run: str) -> set[tuple[int, int]]:
        """Return (start, end) for the run stripped of outer punctuation and for its separator-delimited substrings."""
        separators = [match.start() for match in _NON_TOKEN_CHAR.finditer(run)]
        starts = {
            i: pos + 1
            for i, pos in enumerate([-1, *separators])
            if run[pos + 1 : pos + 2] in self.firsts
        }
        ends = {
            i: end
            for i, end in enumerate([*separators, len(run)])
            if run[end - 1 : end] in self.lasts
        }
        spans = {
            (start, ends.get(i + n_seps, 0))
            for i, start in starts.items()
            for n_seps in range(self.max_marks + 1)
        }
        spans.add(
            (min(starts.values(), default=len(run)), max(ends.values(), default=0))
        )
        return {(start, end) for start, end in spans if start < end}


@dataclass(frozen=True)
class FormatModel:
    """An automaton and a length range per credential format, plus a background automaton for harmless tokens."""

    formats: dict[str, Automaton]
    lengths: dict[str, range]
    harmless: Automaton
    shape: TokenShape

    def find(
        self, text: str, min_log_odds: float
    ) -> Iterator[tuple[int, int, str, float]]:
        """Yield (start, end, format, log odds) for each credential. Overlaps resolve to the highest-scoring match."""
        for match in self.shape.run.finditer(text) if self.formats else ():
            chars, covered = match[0], bytearray(len(match[0]))
            scored = [
                (*self.best_format(chars[start:end]), start, end)
                for start, end in self.shape.candidates(chars)
                if any(end - start in lengths for lengths in self.lengths.values())
            ]
            for log_odds, name, start, end in sorted(scored, reverse=True):
                if log_odds >= min_log_odds and not any(covered[start:end]):
                    covered[start:end] = [True] * (end - start)
                    yield match.start() + start, match.start() + end, name, log_odds

    def best_format(self, token: str) -> tuple[float, str | None]:
        """Return the log odds and name of the most likely format, scored against the best non-secret baseline.

        The baselines are a harmless token, uniformly random characters, and a placeholder repeating a few characters.
        """
        n_distinct = len(set(token))
        log_alphabet_size = log(ALPHABET_SIZE)
        placeholder_score = -n_distinct * log_alphabet_size - len(token) * log(
            n_distinct
        )
        baseline = max(
            self.harmless.log_likelihood(token),
            -len(token) * log_alphabet_size,
            placeholder_score,
        )
        eligible_formats = (
            name for name, lengths in self.lengths.items() if len(token) in lengths
        )
        scores = (
            (self.formats[name].log_likelihood(token) - baseline, name)
            for name in eligible_formats
        )
        return max(scores, default=(float("-inf"), None))


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Extract (`label`, `value`) training examples, so a format matched once can be detected across the corpus.

    Assigned values and access keys are labelled by their kind. Long tokens from documents with no match are labelled
    `HARMLESS_LABEL`. Bare hexadecimal strings are skipped because they are just as often checksums or numbers.
    """

    def label_batch(batch: pa.RecordBatch) -> Iterator[list]:
        labels, values = [], []
        for text, spans in _find_pattern_spans(batch["text"]):
            secrets = [
                (kind, text[value_start:end])
                for kind, _, end, value_start in spans
                if kind != "hex"
            ]
            for label, value in (
                secrets
                if spans
                else [(HARMLESS_LABEL, token) for token in _BARE_VALUE.findall(text)]
            ):
                labels.append(label)
                values.append(value)
        yield [labels, values]

    return map_slices(docs.select("text"), label_batch, "label string, value string")


def learn_formats(examples: DataFrame, max_per_label: int = 2000) -> FormatModel:
    """Learn an automaton for each `label` from at most `max_per_label` of its distinct values.

    `HARMLESS_LABEL` marks tokens that are not secrets. Nulls are ignored and values are never truncated.
    State merging loses length information, so each format is limited to lengths from 75% of its shortest example to
    125% of its longest. A model trained on no examples finds nothing.
    """
    valid_examples = examples.select("label", "value").dropna()
    samples: dict[str, list[str]] = {}
    for label, value in sample_per_label(valid_examples, "label", max_per_label):
        samples.setdefault(label, []).append(value)
    harmless = learn_automaton(samples.pop(HARMLESS_LABEL, []))
    sorted_sizes = {
        label: sorted(map(len, values)) for label, values in samples.items()
    }
    lengths = {
        label: range(sizes[0] * 3 // 4, sizes[-1] * 5 // 4 + 1)
        for label, sizes in sorted_sizes.items()
    }
    min_chars = min(
        (length_range.start for length_range in lengths.values()), default=1
    )
    shape = TokenShape.of(
        [value for values in samples.values() for value in values], min_chars
    )
    return FormatModel(
        {label: learn_automaton(values) for label, values in samples.items()},
        lengths,
        harmless,
        shape,
    )


def scan_secrets(
    docs: DataFrame, model: FormatModel, min_log_odds: float = 12.0
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with `kind`, `start` and exclusive `end` in code points.

    Each of the `SECRET_PATTERNS` is applied independently, giving leftmost non-overlapping matches. A span covers the
    whole match, so an assignment starts at its key; the secret itself starts at `value_start`. Tokens that fit the
    model's characters and lengths are also scored, and those reaching `min_log_odds` become spans of kind
    `LEARNED_KIND` with a `format` and `log_odds`. Spans are ordered by start, then by pattern, with learned ones last.

    Null or empty texts have no spans, and texts are never truncated. There is one output row per input row, including
    duplicates and rows with a null id. Empty input gives empty output. Other columns are ignored, regardless of name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(batch: pa.RecordBatch) -> Iterator[list]:
        spans_per_doc = []
        for text, pattern_spans in _find_pattern_spans(batch["text"]):
            spans = [
                (kind, start, end, None, None, value_start)
                for kind, start, end, value_start in pattern_spans
            ]
            spans += [
                (LEARNED_KIND, *span, span[0])
                for span in broadcast_model.value.find(text, min_log_odds)
            ]
            spans_per_doc.append(sorted(spans, key=lambda span: span[1]))
        yield [batch["doc_id"], spans_per_doc]

    span_fields = "kind: string, start: int, end: int, format: string, log_odds: double, value_start: int"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(
        texts, scan_batch, f"doc_id bigint, spans array<struct<{span_fields}>>"
    )


def _find_pattern_spans(
    column: pa.Array,
) -> Iterator[tuple[str, list[tuple[str, int, int, int]]]]:
    """Pair each text with its (kind, start, end, value_start) matches. Arrow prefilters to the few matching texts."""
    column = column.fill_null("")
    texts = [
        text.decode(errors="replace") for text in column.cast(pa.binary()).to_pylist()
    ]
    spans: list[list[tuple[str, int, int, int]]] = [[] for _ in texts]
    for pattern in SECRET_PATTERNS:
        for index in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern.regex)
        ).to_pylist():
            for match in re.finditer(pattern.regex, texts[index], re.ASCII):
                if len(match[pattern.group]) >= pattern.min_chars:
                    spans[index].append(
                        (pattern.kind, *match.span(), match.start(pattern.group))
                    )
    return zip(texts, spans, strict=True)
