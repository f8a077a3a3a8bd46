"""One minimal deterministic automaton for many regular expressions.

The patterns are read backwards, joined into one nondeterministic automaton, made
deterministic by subset construction and minimised. A single backward pass over the
bytes of a text then tells every position where a match of any pattern starts.

Supported syntax: literals, backslash escapes, ``[classes]``, ``(groups|of|choices)``
and the quantifiers ``? * + {n} {n,} {n,m}``.
"""

from dataclasses import dataclass

import numpy as np

BYTES = range(256)


class _Parser:
    """Recursive descent into tuples: set, cat, alt and rep."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern, 0

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def char(self) -> int:
        c = self.take()
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
            if c.isalnum():
                raise ValueError(f"unsupported escape \\{c}")
        return ord(c)

    def choice(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return ("alt", options) if len(options) > 1 else options[0]

    def sequence(self):
        items = []
        while self.peek() not in ("", "|", ")"):
            items.append(self.repeated(self.atom()))
        return ("cat", items)

    def atom(self):
        if self.peek() == "(":
            self.take()
            inside = self.choice()
            self.take()
            return inside
        if self.peek() == "[":
            self.take()
            chars = set()
            while self.peek() != "]":
                low = high = self.char()
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    high = self.char()
                chars.update(range(low, high + 1))
            self.take()
            return ("set", frozenset(chars))
        return ("set", frozenset([self.char()]))

    def repeated(self, item):
        bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}
        if self.peek() in bounds and self.peek():
            return ("rep", item, *bounds[self.take()])
        if self.peek() == "{":
            end = self.text.index("}", self.at)
            low, comma, high = self.text[self.at + 1:end].partition(",")
            self.at = end + 1
            return ("rep", item, int(low), int(high) if high else None if comma else int(low))
        return item


class _Nfa:
    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, node, start: int) -> int:
        """Add the reversed node from ``start`` on; returns its end state."""
        kind, body = node[0], node[1]
        if kind == "set":
            end = self.state()
            own = self.state()
            self.free[start].append(own)
            self.moves[own] = (body, end)
            return end
        if kind == "cat":
            for item in reversed(body):
                start = self.add(item, start)
            return start
        if kind == "alt":
            end = self.state()
            for item in body:
                self.free[self.add(item, start)].append(end)
            return end
        low, high = node[2], node[3]
        for _ in range(low):
            start = self.add(body, start)
        if high is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(body, loop)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(high - low):
            start = self.add(body, start)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``moves[state, byte_class[byte]]`` is the next state; ``accepts[state]`` has bit r
    set when a match of pattern r starts at the byte just read. State 0 is the start."""

    moves: np.ndarray
    byte_class: np.ndarray
    accepts: np.ndarray

    def rows(self) -> list[list]:
        """Transition rows that point at each other, the accept bits at index 256."""
        rows = [[] for _ in self.accepts]
        for row, targets, bits in zip(rows, self.moves[:, self.byte_class].tolist(), self.accepts.tolist()):
            row.extend(rows[t] for t in targets)
            row.append(bits)
        return rows


def compile_patterns(patterns: list[str]) -> Automaton:
    nfa = _Nfa()
    root = nfa.state()
    ends = {nfa.add(_Parser(p).choice(), root): 1 << r for r, p in enumerate(patterns)}
    sets = sorted({m[0] for m in nfa.moves if m}, key=sorted)
    signatures = [tuple(b in s for s in sets) for b in BYTES]
    kinds = {sig: k for k, sig in enumerate(dict.fromkeys(signatures))}
    byte_class = np.array([kinds[sig] for sig in signatures])
    sample = [signatures.index(sig) for sig in kinds]

    known = {nfa.closure([root]): 0}
    todo, moves = list(known), []
    for states in todo:
        live = [nfa.moves[s] for s in states if nfa.moves[s]]
        row = []
        for byte in sample:
            target = nfa.closure([root, *(end for chars, end in live if byte in chars)])
            if target not in known:
                known[target] = len(known)
                todo.append(target)
            row.append(known[target])
        moves.append(row)
    table = np.array(moves)
    accepts = np.array([sum(bit for end, bit in ends.items() if end in states) for states in todo])
    return _minimised(table, byte_class, accepts)


def _minimised(moves: np.ndarray, byte_class: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no input can tell apart, by refining a partition until it is stable."""
    _, part = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([part, part[moves]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == part.max():
            break
        part = finer
    order = np.full(part.max() + 1, -1)
    order[part[0]] = 0
    rest = [p for p in range(len(order)) if p != part[0]]
    order[rest] = np.arange(1, len(order))
    _, first = np.unique(order[part], return_index=True)
    return Automaton(order[part[moves[first]]], byte_class, accepts[first])
