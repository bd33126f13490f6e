"""Plain versions of the operators that hold a whole corpus in memory and use none of their methods."""

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import xxhash

from tests.llm.corpus import Doc, ascii_lower, words


def ngrams(tokens: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts, ends = (
        sorted(at + (step > 0) for at in positions if at + step not in positions)
        for step in (-1, 1)
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def repeated_passages(docs: list[Doc], size: int = 13) -> list[tuple]:
    earliest = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        earliest |= dict.fromkeys(ngrams(words(text), size), doc_id)
    rows = []
    for doc_id, text in docs:
        tokens = words(text)
        own = enumerate(ngrams(tokens, size)) if doc_id is not None else ()
        gone = {
            start + step
            for start, window in own
            if earliest[window] < doc_id
            for step in range(size)
        }
        kept = " ".join(word for at, word in enumerate(tokens) if at not in gone)
        rows.append((doc_id, len(tokens), positions_to_spans(gone), kept))
    return rows


def simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = ngrams(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def simhash_components(prints: set[int], distance: int) -> dict[int, frozenset[int]]:
    groups = {one: frozenset([one]) for one in prints}
    for one, other in itertools.combinations(prints, 2):
        if (one ^ other).bit_count() <= distance and one not in groups[other]:
            merged = groups[one] | groups[other]
            groups |= dict.fromkeys(merged, merged)
    return groups


def near_duplicate_groups(docs: list[Doc]) -> list[tuple]:
    prints = [simhash(text) for _, text in docs]
    groups = simhash_components(set(prints), 2)
    ids = defaultdict(set)
    for (doc_id, _), own in zip(docs, prints):
        ids[groups[own]].add(doc_id)
    return [
        (doc_id, own, min(ids[groups[own]] - {None}, default=None))
        for (doc_id, _), own in zip(docs, prints)
    ]


def shared_lines(docs: list[Doc]) -> list[tuple]:
    def key(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)] |= {doc_id} - {None}
    keepers = {
        line: max(ids)
        for line, ids in holders.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keepers.get(key(line), doc_id) == doc_id]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept), text and "\n".join(kept))
        )
    return rows


def contamination(docs: list[Doc], items: list[Doc], size: int = 13) -> list[tuple]:
    def plain_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    sources = defaultdict(set)
    for item_id, text in items:
        tokens = plain_words(text)
        for window in ngrams(tokens, min(size, len(tokens))) if tokens else ():
            sources[window] |= {str(item_id)} if item_id is not None else set()
    rows = []
    lengths = {len(window) for window in sources}
    for doc_id, text in docs:
        tokens, hit, quoted = plain_words(text), set(), set()
        for start, window in itertools.chain.from_iterable(
            enumerate(ngrams(tokens, each)) for each in lengths
        ):
            if window in sources:
                hit.update(range(start, start + len(window)))
                quoted |= sources[window]
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hit),
                sorted(quoted),
                bool(hit) and 20 * len(hit) >= len(tokens),
            )
        )
    return rows


def text_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 8))
    twice = {
        at + step
        for at, window in enumerate(ngrams(tokens, 8))
        if counts[window] > 1
        for step in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * len(twice) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(twice),
        failed,
    )
