"""Weakly labelled PII training examples from an unlabelled corpus.

Corpus excerpts are labelled with the regex patterns. So that the tagger learns what the patterns
miss, the excerpts are augmented with synthetic values in other common formats, and with non-PII
numbers as negative examples.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    regexp_instr,
    substring,
    when,
)

from cardsieve.llm.documents import hash_fraction, sample_by_hash
from cardsieve.llm.pii_patterns import KINDS, Span, find_pattern_spans
from cardsieve.llm.tasks import map_texts

N_EXCERPTS = 4000

# Templates by PII kind (None for negative examples). Placeholders followed by a length: d = digits,
# h = hex digits, k = uppercase letters and digits. Others: w = a word, o = an octet (0-255).
VALUE_TEMPLATES = {
    "email": (
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}_{d2}@{w}-{w}.co.uk",
        "{w}.{d2}@{w}{d1}.{w}.net",
        "{w}(at){w}.com",
        "{w}[at]{w}[dot]org",
    ),
    "ip": ("{o}.{o}.{o}.{o}",),
    "card": ("{d16}", "{d15}", "{d4} {d4} {d4} {d4}", "{d4}-{d4}-{d4}-{d4}"),
    "phone": (
        "+{d1} ({d3}) {d3}-{d4}",
        "+{d2} {d2} {d4} {d4}",
        "+{d11}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
    ),
    None: (
        "{d1}",
        "{d2}",
        "{d4}",
        "{d6}",
        "({d4})",
        "{d1}.{d1}",
        "{d1}.{d2}.{d1}",
        "${d3}.{d2}",
        "{d2},{d3}",
        "{d2}:{d2}",
        "{d4}-{d2}-{d2}",
        "{d2}/{d2}/{d4}",
        '"{h40}"',
        "{h32}",
        "{w}={h16}",
        "{k20}",
        "{w}.{w}",
        "{w}-{w}",
        "({w})",
    ),
}

_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + string.digits,
}
_EXCERPT_CHARS = 192
_PREFERRED_SAMPLING_WEIGHT = 8
_LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def build_weakly_labelled_examples(
    docs_df: DataFrame, n_excerpts: int = N_EXCERPTS
) -> DataFrame:
    """Return labelled excerpts (`text`, `spans`) from up to `n_excerpts` documents.

    Documents are sampled by text hash. Those containing a digit or `@` are weighted higher, and
    their excerpt is centred on the first such character. Excerpts are deduplicated, and each is
    returned in its original form along with three augmented variants.
    """
    match_position = col("mark")
    sample_key = hash_fraction("text")
    midpoint = when(match_position > 0, match_position).otherwise(
        pmod(F.hash("text"), F.length("text"))
    )
    start = greatest(midpoint - _EXCERPT_CHARS // 2, lit(1))
    excerpts_df = (
        sample_by_hash(
            docs_df.select(col("text").cast("string")),
            "text",
            _PREFERRED_SAMPLING_WEIGHT * n_excerpts,
        )
        .filter("text != ''")
        .withColumn("mark", regexp_instr("text", lit("[0-9@]")))
        .select(
            substring("text", start, _EXCERPT_CHARS).alias("text"),
            when(match_position > 0, sample_key / _PREFERRED_SAMPLING_WEIGHT)
            .otherwise(sample_key)
            .alias("lot"),
        )
        .distinct()
        .orderBy("lot", "text")
        .limit(n_excerpts)
    )
    return map_texts(excerpts_df, _label_batch, _LABELLED_SCHEMA)


def _label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    examples = []
    for text in batch["text"].to_pylist():
        # Skip the Luhn check because a mistyped card number is still PII.
        spans, rng = find_pattern_spans(text, check_luhn=False), random.Random(text)
        examples += [
            (text, spans),
            *(_insert_synthetic_values(text, spans, rng) for _ in range(3)),
        ]
    spans = [
        [(KINDS[kind], start, end) for start, kind, end in spans]
        for _, spans in examples
    ]
    texts = [text for text, _ in examples]
    return pa.record_batch({"text": texts, "spans": pa.array(spans, _SPANS_ARROW_TYPE)})


def _insert_synthetic_values(
    text: str, spans: list[Span], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert two synthetic values at word boundaries outside the existing spans."""
    for kind in rng.choices(list(VALUE_TEMPLATES), [2, 1, 1, 2, 4], k=2):
        boundaries = [
            0,
            *(match.end() for match in re.finditer(r"[^0-9]\s(?![0-9])", text)),
        ]
        insert_at = rng.choice(
            [pos for pos in boundaries if not any(s.start < pos < s.end for s in spans)]
        )
        value = _generate_synthetic_value(rng.choice(VALUE_TEMPLATES[kind]), rng)
        insertion = value + rng.choice([" ", " ", " ", ", ", ". ", ".\n", "\n", "! "])
        shifts = (len(insertion) * (span.start >= insert_at) for span in spans)
        spans = [
            Span(s.start + shift, s.kind, s.end + shift)
            for s, shift in zip(spans, shifts)
        ]
        if kind:
            spans.append(Span(insert_at, KINDS.index(kind), insert_at + len(value)))
        text = text[:insert_at] + insertion + text[insert_at:]
    return text, spans


def _generate_synthetic_value(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] == "o":
            return str(rng.randrange(256))
        length = int(match[2] or rng.randint(2, 9))
        return "".join(
            rng.choices(_ALPHABETS.get(match[1], string.ascii_lowercase), k=length)
        )

    return re.sub(r"\{([a-z])([0-9]*)\}", fill_placeholder, template)
