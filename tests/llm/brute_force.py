"""Single-machine brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import combinations, pairwise, product
from os.path import commonprefix

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relval.llm.bpe import SPLIT_PATTERN, read_ranks
from relval.llm.conversations import DEFAULT_COSTS, Costs
from relval.llm.jobs import vocabulary_path


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def token_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=vocabulary_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@cache
def merging_encoder(name: str) -> tiktoken.Encoding:
    ranks = read_ranks(vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_contamination_finder(items: list[tuple], window: int = 10):
    """Return a function mapping a text to its word count, contaminated word positions and matched item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window, 0) + 1):
                ngram_index[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))

    def find_matches(text: str | None) -> tuple[int, set[int], set]:
        words = tokenize(text)
        positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        return len(words), positions, matched_ids - {None}

    return find_matches


def find_pii_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_card_number(value: str) -> bool:
        luhn_terms = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(float(octet) <= 255 for octet in value.split(".")),
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    ]
    if not re.search("[@0-9]", text or ""):
        return []
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def build_shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    starts = range(max(len(words) - width, 0) + 1 if words else 0)
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: list[frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair in ``sets`` that meets the threshold, keyed by index pair."""
    min_similarity, pairs = Fraction(threshold), {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if overlap := len(left & right):
            if (
                similarity := Fraction(overlap, len(left) + len(right) - overlap)
            ) >= min_similarity:
                pairs[i, j] = float(similarity)
    return pairs


def find_duplicate_groups(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Return each row's ID, shingle count and the minimum ID in its connected component."""
    shingle_sets = [build_shingle_set(row[1], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in find_similar_pairs(shingle_sets, threshold):
        for i in (merged := components[left] | components[right]):
            components[i] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def word_counts(texts, min_count: int = 1) -> Counter:
    counts = Counter(
        word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))
    )
    return Counter(
        {word: n for word, n in counts.items() if len(word) >= 6 and n >= min_count}
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def find_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    """Return (word, correction, root, count, neighbour count, correction's count) for each word."""
    neighbours = defaultdict(list)
    for a, b in combinations(counts, 2):
        if (
            abs(len(a) - len(b)) <= 1
            and (len(a) < 5 or a[:2] == b[:2] or a[-2:] == b[-2:])
            and is_one_edit_apart(a, b)
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    most_frequent = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbours.items()
    }
    corrections = {
        word: variant
        for word, variant in most_frequent.items()
        if counts[variant] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def _enumerate_repairs(
    rows: list[tuple], costs: Costs, exhaustive: bool
) -> list[tuple]:
    """Return valid repairs with at most two consecutive insertions, as (cost, audit, role initials, lines).

    Unless ``exhaustive`` is set, dominated paths are pruned at each step.
    """

    def prune(paths: list[tuple]) -> list[tuple]:
        paths = [path for path in paths if re.fullmatch("s?(ua)*u?", path[2])]
        return (
            paths
            if exhaustive
            else [
                *{
                    (p[2][-1:], p[1][-2:]): p for p in sorted(paths, reverse=True)
                }.values()
            ]
        )

    def extend_paths(paths: list[tuple], options: list[tuple]) -> list[tuple]:
        return prune(
            [
                (
                    cost + edit_cost,
                    audit + edit,
                    initials + line[:1],
                    lines + (line,) * bool(line),
                )
                for cost, audit, initials, lines in paths
                for edit, edit_cost, line in options
            ]
        )

    def with_insertions(paths: list[tuple]) -> list[tuple]:
        insertions = [("I", costs.insert, "user:"), ("I", costs.insert, "assistant:")]
        one_insertion_paths = extend_paths(paths, insertions)
        return (
            paths + one_insertion_paths + extend_paths(one_insertion_paths, insertions)
        )

    paths = [(0, "", "", ())]
    for role, text, fault in rows:
        penalty, options = costs.truncated * (fault == "truncated"), [
            ("D", costs.delete, "")
        ]
        if fault not in ("blank", "duplicate"):
            options.append(("K", penalty, f"{role}:{text}"))
            options += [
                ("R", costs.rerole + penalty, f"{new_role}:{text}")
                for new_role in ("user", "assistant")
            ]
        paths = extend_paths(with_insertions(paths), options)
    return [
        path for path in with_insertions(paths) if re.fullmatch("(s?(ua)+)?", path[2])
    ]


def build_conversation_reports(
    rows, costs: Costs = DEFAULT_COSTS, exhaustive: bool = False
) -> list[tuple]:
    """Return each conversation's counts of gaps, faults and invalid role transitions, and its minimum-cost repair."""
    conversations, reports = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id in sorted(conversations, key=lambda key: (key is not None, key)):
        labelled_rows, turns = [], {
            turn for has_turn, turn, _, _ in conversations[conv_id] if has_turn
        }
        for _, _, role, text in sorted(conversations[conv_id]):
            non_whitespace = re.sub("[\x20\x09-\x0d]", "", text)
            faults = {
                "blank": not non_whitespace,
                "duplicate": any(
                    previous[:2] == (role, text) for previous in labelled_rows
                ),
                "truncated": not non_whitespace.endswith((".", "!", "?")),
            }
            labelled_rows.append((role, text, next(filter(faults.get, faults), None)))
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        counts = [sum(row[2] == fault for row in labelled_rows) for fault in faults]
        n_invalid = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in pairwise(labelled_rows)
        )
        cost, audit, _, lines = min(
            _enumerate_repairs(labelled_rows, costs, exhaustive)
        )
        reports.append(
            (
                conv_id,
                gaps,
                *counts,
                n_invalid,
                cost,
                audit,
                sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return reports


def extract_line_block_text(page: str) -> str:
    """Extract the main text by line-block density from a page of plain <div>, <p> and link-only lines.

    Each extracted span runs from a rise in density to the last nearby drop.
    """
    lines = re.findall(
        "</?div>|<p><a.*?>(.*?)</a></p>|<p>(.*?)</p>", f"<div>{page}</div>"
    )
    block_sizes = [
        len(line[1]) + len(next_line[1]) for line, next_line in pairwise(lines)
    ]
    labels = "".join(
        "S" if size >= min(200, 0.3 * max(block_sizes)) else "t" if size else "0"
        for size in block_sizes
    )
    spans = (match.span() for match in re.finditer("t*S(?:(?:0?[tS])*0?S)?t*", labels))
    return "\n\n".join(
        "".join(line)
        for start, stop in spans
        for line in lines[start + 1 : stop]
        if any(line)
    )


def find_sensitive_term_spans(
    texts: list[str], alpha: float = 1.5
) -> list[list[tuple]]:
    """Return the spans of terms in each text that reveal one of its PII entities.

    Uses per-entity co-occurrence counts only and assumes that no texts are near-duplicates.
    """
    entities, tokens = [], []
    for text in texts:
        entities.append(
            {text[start:end].lower() for _, start, end in find_pii_identifiers(text)}
        )
        for _, start, end in find_pii_identifiers(text):
            text = text[:start] + " " * (end - start) + text[end:]
        tokens.append(list(re.finditer(r"[^\W_]+", text.lower())))
    terms = [{word[0] for word in words} for words in tokens]
    doc_freq = Counter(item for doc_items in entities + terms for item in doc_items)
    cooccurrences = Counter(
        pair
        for pii, doc_terms in zip(entities, terms)
        for pair in product(pii, doc_terms)
    )

    def reveals(entity: str, term: str) -> bool:
        n_both = cooccurrences[entity, term]
        n_term = doc_freq[term]
        prior = doc_freq[entity] / len(texts)
        llr = sum(
            n * math.log(n / (n_term * p))
            for n, p in ((n_both, prior), (n_term - n_both, 1 - prior))
            if n
        )
        return (
            n_both >= 3
            and llr >= 14
            and math.log(n_both / n_term / prior) >= -math.log(prior) / alpha
        )

    return [
        [w.span() for w in words if any(reveals(e, w[0]) for e in pii)]
        for pii, words in zip(entities, tokens)
    ]
