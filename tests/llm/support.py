"""Synthetic text generators and single-machine reference implementations of the operators."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from shelfmetrics.llm.edit_scripts import EditCosts


def words_of(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def random_text(rng: random.Random, length: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), 40
        ).split()
    return " ".join(words)


def reference_token_ids(vocabulary, texts) -> list[list[int]]:
    """Tokenize each text without chunking and append the end-of-text token id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


def reference_component_ids(ids: list[int], edges) -> list[int]:
    """Return the smallest id in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{index} for index in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [min(ids[index] for index in members) for members in components]


def sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def reference_edit_script(
    turns: list[tuple[str | None, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Return the minimum cost, edit script and resulting role initials for (defect, role initial) turns.

    Uses dynamic programming, one turn at a time.
    """

    def extend_paths(paths: dict, transitions: list[tuple[int, str, str]]) -> dict:
        best = {}
        for last_role, (cost, script, initials) in paths.items():
            for edit_cost, edit, next_role in transitions:
                if not next_role or last_role + next_role in (
                    "s",
                    "u",
                    "su",
                    "ua",
                    "au",
                ):
                    path = cost + edit_cost, script + edit, initials + next_role
                    best[next_role or last_role] = min(
                        path, best.get(next_role or last_role, path)
                    )
        return best

    def extend_with_insertions(
        paths: dict, transitions: list[tuple[int, str, str]]
    ) -> dict:
        best = {}
        for _ in range(3):
            for last_role, path in extend_paths(paths, transitions).items():
                best[last_role] = min(path, best.get(last_role, path))
            paths = extend_paths(paths, [(costs.insert, "I", role) for role in "ua"])
        return best

    paths = {"": (0, "", "")}
    for defect, initial in turns:
        penalty = costs.truncated * (defect == "truncated")
        keep_transitions = [
            (penalty, "K", initial or "?"),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        paths = extend_with_insertions(
            paths,
            [
                (costs.delete, "D", ""),
                *([] if defect in ("blank", "duplicate") else keep_transitions),
            ],
        )
    return min(
        path
        for last_role, path in extend_with_insertions(paths, [(0, "", "")]).items()
        if last_role in ("", "a")
    )


def reference_repairs(turns: list[tuple]) -> set[tuple]:
    """Return each conversation's defect counts, repair cost, edit script and digest from (id, turn, role, text) rows."""
    conversations, results = defaultdict(list), set()
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        messages, defects, seen = [row[2:] for row in sorted(conv_turns)], [], set()
        for role, text in messages:
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            defects.append(
                next((defect for defect, applies in checks.items() if applies), None)
            )
            seen.add((role, text))
        initials = [role[:1] for role, _ in messages]
        cost, script, new_initials = reference_edit_script(
            list(zip(defects, initials, strict=True))
        )
        lines, remaining = [], iter(messages)
        for edit in script:
            role, text = (None, "") if edit == "I" else next(remaining)
            if edit != "D":
                repaired_role = (
                    role
                    if edit == "K"
                    else {"u": "user", "a": "assistant"}[new_initials[len(lines)]]
                )
                lines.append(f"{repaired_role}:{text}")
        turn_numbers = {turn for has_number, turn, *_ in conv_turns if has_number}
        missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
        )
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        results.add(
            (
                conv_id,
                missing_turns,
                *map(defects.count, checks),
                invalid_transitions,
                cost,
                script,
                digest,
            )
        )
    return results
