"""Naive reference implementations of the corpus operators, used as test oracles."""

import re
import string
from functools import cache
from itertools import combinations, pairwise

from tokenizers import Tokenizer

from cardsieve.llm.tokenizing import default_tokenizer_file

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def token_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    if abs(len(left) - len(right)) > limit:
        return False
    boundaries = [len(left) * n // (limit + 1) for n in range(limit + 2)]
    if not any(left[start:end] in right for start, end in pairwise(boundaries)):
        return False
    # Furthest index reached in `left` with the edits so far, keyed by diagonal (j - i).
    frontier = {0: 0}
    for _ in range(limit + 1):
        prev_frontier, frontier = frontier, {}
        for diagonal, i in prev_frontier.items():
            j = i + diagonal
            while i < len(left) and j < len(right) and left[i] == right[j]:
                i, j = i + 1, j + 1
            if (i, j) == (len(left), len(right)):
                return True
            for a, b in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                if a <= len(left) and b <= len(right):
                    frontier[b - a] = max(a, frontier.get(b - a, 0))
    return False


def remove_duplicate_lines(
    rows: list[tuple], max_edits: int = 2, min_chars: int = 20, chars_per_edit: int = 20
) -> list:
    def is_near_duplicate(line: str, other: str) -> bool:
        limit = max(max_edits, max(len(line), len(other)) // chars_per_edit)
        return within_edit_distance(line, other, limit)

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        kept_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if not line.strip(" \t\r"):
                kept_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(is_near_duplicate(line, other) for other in candidates):
                n_near += 1
            else:
                kept_lines.append(line)
            seen.add(line)
        result.append(
            (doc_id, text and "\n".join(kept_lines), len(lines), n_exact, n_near)
        )
    return result


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i]))
        for i in shingle_sets
    ]


def tokenize_for_search(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def find_matched_positions(
    text: str | None, item: str | None, window: int, slop: int
) -> set[int]:
    """Return the word positions covered by the shortest match of each item window at each start."""
    words = tokenize_for_search(text)
    item_words = tokenize_for_search(item)
    matched = set()
    for window_start in range(max(len(item_words) - window + 1, bool(item_words))):
        phrase = item_words[window_start : window_start + window]
        for start in (n for n, word in enumerate(words) if word == phrase[0]):
            n_matched = 0
            for position in range(start, min(start + len(phrase) + slop, len(words))):
                n_matched += words[position] == phrase[n_matched]
                if n_matched == len(phrase):
                    matched.update(range(start, position + 1))
                    break
    return matched


def _passes_luhn(digits: str) -> bool:
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19
            and _passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
