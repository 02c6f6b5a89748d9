"""Pure-Python reference implementations of spelling variant detection and conversation repair."""

import re
from collections import defaultdict
from itertools import combinations, pairwise, product

from freightdock.llm.edit_search import EditCosts

WELL_FORMED_PATTERN = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def are_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[prefix_len + 1 :] == shorter[prefix_len:]


def find_neighbours_pairwise(words):
    return [pair for pair in combinations(words, 2) if are_one_edit_apart(*pair)]


def find_neighbours_by_edits(words):
    """Find neighbours by enumerating deletions and substitutions; scales to large vocabularies."""
    letters = ["", *set("".join(words))]
    edits = (
        (word, word[:i] + letter + word[i + 1 :])
        for word in words
        for i in range(len(word))
        for letter in letters
        if letter < word[i]
    )
    return {(word, edited) for word, edited in edits if edited in words}


def variants(counts, pairs, min_ratio=10):
    neighbours = defaultdict(list)
    for left, right in pairs:
        neighbours[left].append(right)
        neighbours[right].append(left)
    top_neighbours = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in neighbours
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= min_ratio * counts[word]
    }
    for word, n in counts.items():
        root, form = word, preferred_forms.get(word)
        while root in preferred_forms:
            root = preferred_forms[root]
        yield dict(
            word=word,
            form=form,
            root=root,
            n=n,
            n_near=len(neighbours[word]),
            form_n=counts.get(form),
        )


def find_turn_faults(turns):
    seen = set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _list_repair_options(turns, costs):
    """Yield the candidate edits for each insertion point and turn as (cost, audit, output turns)."""
    insert_options = [
        (
            costs.insert * len(roles),
            "I" * len(roles),
            [(ROLES[role], "") for role in roles],
        )
        for roles in ("", "u", "a", "ua", "au")
    ]
    yield insert_options
    for (role, text), fault in zip(turns, find_turn_faults(turns)):
        penalty = costs.truncated * (fault == "truncated")
        keep_options = [
            (penalty + costs.rerole, "R", [(new_role, text)])
            for new_role in ROLES.values()
        ]
        keep_options.append((penalty, "K", [(role, text)]))
        yield [
            (costs.delete, "D", []),
            *keep_options * (fault not in ("blank", "duplicate")),
        ]
        yield insert_options


def _encode_roles(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def repair_by_brute_force(turns, costs=EditCosts()):
    plans = (
        (sum(cost), "".join(audit), sum(output_turns, []))
        for cost, audit, output_turns in (
            zip(*edits) for edits in product(*_list_repair_options(turns, costs))
        )
    )
    return min(
        plan for plan in plans if WELL_FORMED_PATTERN.fullmatch(_encode_roles(plan[2]))
    )


def repair_by_dynamic_programming(turns, costs=EditCosts()):
    """Find the minimum-cost repair in a backward pass, keeping the best suffix per starting role."""
    best_suffixes = {"": (0, "", [])}
    for options in reversed(list(_list_repair_options(turns, costs))):
        candidates = defaultdict(list)
        for (cost, audit, output_turns), (start_role, suffix) in product(
            options, best_suffixes.items()
        ):
            roles = (
                _encode_roles(output_turns)
                + {"": "", "a": "a", "u": "ua", "s": "sua"}[start_role]
            )
            if WELL_FORMED_PATTERN.fullmatch(roles) or WELL_FORMED_PATTERN.fullmatch(
                "u" + roles
            ):
                candidates[roles[:1]].append(
                    (cost + suffix[0], audit + suffix[1], output_turns + suffix[2])
                )
        best_suffixes = {
            start_role: min(plans) for start_role, plans in candidates.items()
        }
    return best_suffixes[min(best_suffixes.keys() - {"a"}, key=best_suffixes.get)]


def build_conversation_report(rows, costs=EditCosts()):
    """Return the summary and ``repaired`` turns for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    faults = list(find_turn_faults(turns))
    transitions = pairwise(role[:1] for role, _ in turns)
    return dict(
        zip(("cost", "audit", "repaired"), repair_by_dynamic_programming(turns, costs)),
        gaps=(
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        illegal=sum(a + b not in ("su", "ua", "au") for a, b in transitions),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
    )
