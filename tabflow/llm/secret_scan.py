"""Secret detection and redaction: regexes catch high-confidence matches, and a trained CRF tagger finds the rest."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from tabflow.llm.arrays import sizes_to_offsets, merge_spans, numbers
from tabflow.llm.crf import BEGIN, INSIDE, CRFTagger, Tokens
from tabflow.llm.secret_examples import inject_secret_or_decoy
from tabflow.llm.tasks import bounded_sample, map_texts, text_bytes
from tabflow.llm.texts import TextBatch

Span = tuple[str, int, int]

# Maps each kind of secret to its regex and the minimum length of the last capture group, which holds the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CRF_KIND = "crf"
KINDS = (*PATTERNS, CRF_KIND)
SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"

# Approximate size in bytes of a training passage, which is taken from a random offset in a document.
PASSAGE_BYTES = 90


@dataclass(frozen=True)
class SecretScanner:
    tagger: CRFTagger

    @classmethod
    def fit(cls, docs: DataFrame, examples: int = 4000, seed: int = 0) -> SecretScanner:
        """Train the tagger on a bounded sample of `examples` passages, each from a randomly chosen document.

        The passages represent ordinary text in this corpus. Each has a synthetic secret or decoy injected, and regex
        matches are also labelled as secrets. Passages are reused if there are too few documents. If there are none,
        the examples contain only the injected text.
        """
        sample_key = xxhash64(lit(seed), text_bytes())
        text = text_bytes()
        start = (
            pmod(
                F.hash(sample_key), greatest(length(text) - PASSAGE_BYTES, lit(0)) + 1
            ).cast("int")
            + 1
        )
        passages_df = docs.select(
            sample_key.alias("draw"),
            substring(text, start, lit(PASSAGE_BYTES)).alias("passage"),
        )
        sample = bounded_sample(passages_df, col("draw"), examples).collect()
        passages = [row.passage.decode(errors="ignore") for row in sample] or [""]

        rng = random.Random(seed)
        synthetic_examples = [
            inject_secret_or_decoy(passages[index % len(passages)], rng)
            for index in range(examples)
        ]
        return cls.learn(
            [
                (text, spans + [span[1:] for span in find_pattern_spans(text)])
                for text, spans in synthetic_examples
            ]
        )

    @classmethod
    def learn(
        cls, examples: Sequence[tuple[str, Sequence[tuple[int, int]]]]
    ) -> SecretScanner:
        """Train the tagger on short texts, each labelled with the code point spans of all its secrets."""
        texts = TextBatch.of(pa.array([text for text, _ in examples]))
        byte_offsets = [
            text_start + len(text[:char_offset].encode())
            for (text, spans), text_start in zip(examples, texts.bounds)
            for span in spans
            for char_offset in span
        ]
        starts, ends = merge_spans(*np.array(byte_offsets, np.int64).reshape(-1, 2).T)
        tokens = Tokens.of(texts)
        tags = np.zeros(len(tokens.starts), np.int8)
        for start_token, end_token in zip(
            np.searchsorted(tokens.ends, starts, "right"),
            np.searchsorted(tokens.starts, ends),
        ):
            tags[start_token], tags[start_token + 1 : end_token] = BEGIN, INSIDE
        # A single secret makes a short text look like code, but not a long one, so mark every other example as prose.
        tokens = replace(
            tokens, file_kinds=tokens.file_kinds * (np.arange(len(texts)) % 2)
        )
        return cls(CRFTagger.fit(tokens, tags))

    def scan(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        whole_matches: bool = False,
    ) -> DataFrame:
        """Scan the full `text` and return the `keep` columns plus `spans` (`kind`, `start` and `end`, in code points).

        All regex matches are reported, even if different kinds overlap. Tagger spans are added unless regex matches
        fully cover them. Spans are sorted by start, with ties broken by the order of `KINDS`. Rows are scanned
        independently, so duplicate rows and null ids pass through, and empty input returns no rows. Null or empty text
        has no spans. Other columns are ignored. For an assignment, the span covers only the value, or starts at the
        key name if `whole_matches` is set.
        """
        scanner_bc = docs.sparkSession.sparkContext.broadcast(self)

        def scan_batch(texts: TextBatch) -> list[list]:
            spans_by_index = {
                index: spans
                for index, _, spans in scanner_bc.value.findings(texts, whole_matches)
            }
            return [[spans_by_index.get(index, []) for index in range(len(texts))]]

        return map_texts(docs, scan_batch, SPANS_SCHEMA, keep)

    def redact(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace the spans `scan` finds with `placeholder`, keeping all rows and columns. Null text becomes empty."""
        scanner_bc = docs.sparkSession.sparkContext.broadcast(self)

        def redact_batch(texts: TextBatch) -> list[pa.Array]:
            has_secret = np.zeros(len(texts), bool)
            replacements = []
            for index, text, spans in scanner_bc.value.findings(texts):
                starts, ends = merge_spans(*np.array([span[1:] for span in spans]).T)
                replacements.append(
                    placeholder.join(
                        text[end:start]
                        for end, start in zip([0, *ends], [*starts, None])
                    )
                )
                has_secret[index] = True
            return [
                pc.replace_with_mask(
                    texts.column(),
                    has_secret,
                    pa.array(replacements, pa.large_binary()),
                )
            ]

        redacted_df = map_texts(docs, redact_batch, "text binary", keep=docs.columns)
        return redacted_df.withColumn("text", col("text").cast("string")).to(
            docs.schema.toNullable()
        )

    def findings(
        self, texts: TextBatch, whole_matches: bool = False
    ) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield `(index, text, spans)` for each text in which a secret is detected."""
        starts, ends = self.tagger.spans(texts)
        span_offsets = np.searchsorted(starts, texts.bounds)
        # Prefilter with Arrow's regex engine, which finds the few matching texts far faster than Python extracts matches.
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern, _ in PATTERNS.values()
        )
        is_candidate = numbers(
            pc.match_substring_regex(texts.column(), combined_pattern)
        ) | (np.diff(span_offsets) > 0)
        for index in np.flatnonzero(is_candidate).tolist():
            raw, span_slice = texts[index], slice(
                span_offsets[index], span_offsets[index + 1]
            )
            text = raw.decode(errors="replace")
            spans, is_matched = find_pattern_spans(text, whole_matches), np.zeros(
                len(text), bool
            )
            for _, start, end in spans:
                is_matched[start:end] = True
            byte_to_char = sizes_to_offsets(np.frombuffer(raw, np.uint8) >> 6 != 2)
            char_offsets = (
                byte_to_char[byte_offsets[span_slice] - texts.bounds[index]].tolist()
                for byte_offsets in (starts, ends)
            )
            spans += [
                (CRF_KIND, start, end)
                for start, end in zip(*char_offsets)
                if not is_matched[start:end].all()
            ]
            if spans:
                yield index, text, sorted(
                    spans, key=lambda span: (span[1], KINDS.index(span[0]))
                )


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return the leftmost non-overlapping matches of each pattern, skipping secrets below its minimum length."""
    return [
        (kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
