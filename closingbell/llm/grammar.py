"""Probabilistic automata learned from example strings, by merging states of a prefix tree that behave alike."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Characters of one class behave alike in credentials; all others stand for themselves.
_CLASSES = {**dict.fromkeys("0123456789", "9"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "z"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")}
_CLASS_SIZE = {"9": 10, "a": 6, "z": 20, "A": 26}
_SYMBOLS = sorted({*_CLASSES.values(), *"+/_.=-"})
_END = len(_SYMBOLS)
#: The number of each ASCII character's symbol; one past all where it has none.
_CODE = bytes(_SYMBOLS.index(x) if x in _SYMBOLS else _END + 1 for x in (_CLASSES.get(chr(k), chr(k)) for k in range(128))).ljust(256)
#: What a character of a class costs besides the class, in nats.
_WITHIN = np.log([_CLASS_SIZE.get(x, 1) for x in _SYMBOLS])


def _codes(text: str) -> bytes:
    return text.encode("ascii").translate(_CODE)


@dataclass(frozen=True)
class Automaton:
    """``target`` and ``cost`` per state and symbol; a cost is that of one character of the symbol's class."""

    target: np.ndarray
    cost: np.ndarray

    @cached_property
    def _steps(self) -> list[list[tuple[float, int]]]:
        return [list(zip(*x, strict=True)) for x in zip(self.cost.tolist(), self.target.tolist(), strict=True)]

    def cost_per_character(self, text: str) -> float:
        """Minus the log-likelihood of a string's characters over their number; others than the alphabet's aren't allowed.

        That it ends there doesn't count, as this would weigh more in short strings than in long ones.
        """
        steps, state, total = self._steps, 0, 0.0
        for code in _codes(text):
            cost, state = steps[state][code]
            total += cost
        return total / max(1, len(text))


def learn(examples: Iterable[str], doubt: float = 0.05, smoothing: float = 0.2) -> Automaton:
    """The automaton of the examples (ALERGIA): prefix-tree states merge unless their next symbols differ significantly.

    ``doubt`` is the chance of telling apart two states that are alike, at most a quarter.
    Symbols never seen in a state keep a small likelihood and lead to the start. Without
    examples every string is equally likely.
    """
    follow: list[dict[int, int]] = [{}]
    seen: list[dict[int, int]] = [defaultdict(int)]
    #: States that a single example reaches, with its codes and the place in them: long strings need no states of their own.
    rest: dict[int, tuple[bytes, int]] = {}

    def add(state: int, codes: bytes, at: int) -> None:
        """Adds the codes from a place on to the subtree at a state."""
        while True:
            if state in rest:
                add(state, *rest.pop(state))
            code = codes[at] if at < len(codes) else _END
            seen[state][code] += 1
            if code == _END:
                return
            at += 1
            if code not in follow[state]:
                follow[state][code] = len(follow)
                rest[len(follow)] = codes, at
                follow.append({})
                seen.append(defaultdict(int))
                return
            state = follow[state][code]

    for text in sorted(examples):
        add(0, _codes(text), 0)
    spread = np.sqrt(0.5 * np.log(2 / doubt))

    def alike(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if a in rest or b in rest:  # a single example never differs significantly
                continue
            total_a, total_b = sum(seen[a].values()), sum(seen[b].values())
            if not total_a or not total_b:
                continue
            bound = spread * (total_a**-0.5 + total_b**-0.5)
            if any(abs(seen[a].get(x, 0) / total_a - seen[b].get(x, 0) / total_b) > bound for x in {*seen[a], *seen[b]}):
                return False
            if bound < 2:  # below that no difference could show further on
                pairs += [(follow[a][x], follow[b][x]) for x in follow[a].keys() & follow[b].keys() if follow[a][x] != follow[b][x]]
        return True

    def fold(a: int, b: int) -> None:
        """Adds the subtree at b, which nothing else leads to, to state a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if b in rest:
                add(a, *rest.pop(b))
                continue
            if a in rest:
                add(a, *rest.pop(a))
            for code, count in seen[b].items():
                seen[a][code] += count
            for code, child in follow[b].items():
                if code in follow[a]:
                    pairs.append((follow[a][code], child))
                else:
                    follow[a][code] = child

    settled, waiting = [0], [(0, code) for code in sorted(follow[0])]
    while waiting:
        parent, code = waiting.pop(0)
        state = follow[parent][code]
        if state in settled:
            continue
        twin = next((x for x in settled if alike(x, state)), None)
        if twin is None:
            settled.append(state)
            waiting += [(state, x) for x in sorted(follow[state])]
        else:
            follow[parent][code] = twin
            fold(twin, state)
            waiting += [(x, y) for x in settled for y in sorted(follow[x]) if follow[x][y] not in settled and (x, y) not in waiting]
    number = {state: k for k, state in enumerate(settled)}
    target = np.zeros((len(settled), _END), np.int64)
    counts = np.full((len(settled), _END + 1), smoothing)
    for state, k in number.items():
        for code, count in seen[state].items():
            counts[k, code] += count
        for code, child in follow[state].items():
            target[k, code] = number[child]
    return Automaton(target, _WITHIN - np.log(counts / counts.sum(axis=1, keepdims=True))[:, :_END])
