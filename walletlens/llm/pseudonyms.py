"""Replace PII in text with keyed, format-preserving pseudonyms.

Card numbers, IBANs, phone numbers, US social security numbers, IPv4 addresses, dates from 1900 to 2099 and email
addresses are validated, and then permuted among the valid values of their format by a Feistel network. For a given
secret, the mapping is one-to-one and deterministic across documents and runs, so it needs no lookup table and no
shuffle. Values that fail validation, such as a number with a wrong check digit or 30 February, are left unchanged.
Names and postal addresses are not detected.

Anyone with the secret can restore the original values. As with any permutation, a value occasionally maps to itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.batches import map_slices, lengths_to_offsets
from walletlens.llm.feistel import Feistel
from walletlens.llm.personal_formats import PII_FORMATS
from walletlens.llm.rows import column, with_struct_fields

# Prefilter: every PII value contains either "@" or several digits, with each character within _REACH of a digit.
_TELLTALE, _REACH = "[0-9@]", 48
_DIGIT_REGION_PATTERN = re.compile(f"[0-9](?:[^0-9]{{0,{2 * _REACH}}}[0-9]+)+")

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_RESULT_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
)


def pseudonymize(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """Replace PII with pseudonyms, recording each one's ``kind``, ``start`` and ``end`` in the ``replaced`` array.

    Offsets are zero-based character positions in the new text. Texts are scanned in full regardless of length; null
    and empty texts are unchanged and get an empty array. Duplicate rows are preserved with identical results, and
    empty input gives empty output. Other columns are preserved, but an existing ``replaced`` column is overwritten.
    """
    return _rewrite_documents(docs, Feistel.from_secret(secret), text_col)


def restore(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """Reverse `pseudonymize`. Restored dates may differ from the originals in zero padding or month abbreviation."""
    return _rewrite_documents(
        docs, Feistel.from_secret(secret, backwards=True), text_col
    )


def rewrite_text(text: str, cipher: Feistel) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute the valid PII values in a text. Return the new text and each replacement's (kind, start, end) in it."""
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(_find_replacements(text, cipher)):
        output_pos += start - input_pos
        spans.append((kind, output_pos, output_pos + len(pseudonym)))
        parts += [text[input_pos:start], pseudonym]
        input_pos = end
        output_pos = output_pos + len(pseudonym)
    return "".join([*parts, text[input_pos:]]), spans


def _find_replacements(
    text: str, cipher: Feistel
) -> Iterator[tuple[int, int, str, str]]:
    replaced_mask = bytearray(len(text))
    digit_regions = [
        (max(region.start() - _REACH, 0), region.end() + _REACH)
        for region in _DIGIT_REGION_PATTERN.finditer(text)
    ]
    email_regions = [(0, len(text))] if "@" in text else []
    for kind, pattern, pseudonym_fn in PII_FORMATS:
        for pos, region_end in email_regions if kind == "email" else digit_regions:
            while match := pattern.search(text, pos, region_end):
                start, end = match.span()
                if not any(replaced_mask[start:end]) and (
                    pseudonym := pseudonym_fn(match, cipher)
                ):
                    replaced_mask[start:end] = b"\1" * (end - start)
                    yield start, end, kind, pseudonym
                    pos = end
                else:
                    pos = start + 1


def _rewrite_documents(docs: DataFrame, cipher: Feistel, text_col: str) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _TELLTALE).fill_null(False)
        results = [
            rewrite_text(text, cipher)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        span_counts = np.zeros(len(texts), np.int64)
        span_counts[candidate_mask.to_numpy(zero_copy_only=False)] = [
            len(spans) for _, spans in results
        ]
        new_texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array([text for text, _ in results], texts.type)
        )
        all_spans = pa.array(
            [span for _, spans in results for span in spans], _SPAN_TYPE
        )
        span_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(span_counts).astype(np.int32), all_spans
        )
        return pa.StructArray.from_arrays([new_texts, span_lists], ["text", "spans"])

    result = map_slices(
        F.make_valid_utf8(column(text_col).cast("string")),
        rewrite_batch,
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, result, {text_col: "text", "replaced": "spans"})
