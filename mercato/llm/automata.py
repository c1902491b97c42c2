"""Many patterns in one pass: patterns compiled to a single minimised deterministic automaton.

A :class:`Rule` is a ``head`` pattern followed by one or more characters of
its ``tail`` class.  A match is certain at its first tail character, and then
runs to the end of the tail; the next match of the same rule starts after it.
Matches shorter than ``min_tail`` tail characters are dropped, not retried.

:func:`compile_rules` turns all heads into position automata, combines them by
subset construction, merges equivalent states by partition refinement and lays
the result out as one transition array.  Scanning costs one array lookup per
byte, however many rules there are.  The automaton finds where matches end;
the reversed position automaton of the rule then finds the leftmost start.

Heads know literals, escapes (``\\xHH`` and ``\\.``), classes, groups,
alternatives, ``?``, ``*``, ``+`` and ``{n}``, all over ASCII.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rule:
    kind: str
    head: str
    tail: str
    min_tail: int = 1
    ignore_case: bool = False


class _Positions:
    """Position automaton of a pattern: character sets and which position may follow which."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.pattern, self.at, self.ignore_case = pattern, 0, ignore_case
        self.chars: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        tree = self._alternatives()
        if self.at != len(pattern):
            raise ValueError(f"unbalanced pattern {pattern!r}")
        _, self.first, self.last = self._link(tree)

    def _peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _alternatives(self):
        options = [self._sequence()]
        while self._peek() == "|":
            self.at += 1
            options.append(self._sequence())
        return ("or", options) if len(options) > 1 else options[0]

    def _sequence(self):
        parts = []
        while self._peek() not in ("", "|", ")"):
            atom = self._atom()
            mark = self._peek()
            if mark in ("?", "*", "+"):
                self.at += 1
                atom = (mark, atom)
            elif mark == "{":
                end = self.pattern.index("}", self.at)
                atom = ("seq", [atom] * int(self.pattern[self.at + 1 : end]))
                self.at = end + 1
            parts.append(atom)
        return ("seq", parts)

    def _atom(self):
        if self._peek() == "(":
            self.at += 1
            inner = self._alternatives()
            if self._peek() != ")":
                raise ValueError(f"unclosed group in {self.pattern!r}")
            self.at += 1
            return inner
        if self._peek() == "[":
            self.at += 1
            members: set[int] = set()
            while self._peek() != "]":
                low = high = self._char()
                if self._peek() == "-" and self.pattern[self.at + 1] != "]":
                    self.at += 1
                    high = self._char()
                members.update(range(low, high + 1))
            self.at += 1
            return ("set", self._cased(members))
        return ("set", self._cased({self._char()}))

    def _char(self) -> int:
        c = self.pattern[self.at]
        self.at += 1
        if c != "\\":
            return ord(c)
        c = self.pattern[self.at]
        self.at += 1
        if c != "x":
            return ord(c)
        self.at += 2
        return int(self.pattern[self.at - 2 : self.at], 16)

    def _cased(self, members: set[int]) -> frozenset[int]:
        if self.ignore_case:
            members = members | {ord(chr(m).swapcase()) for m in members if chr(m).isalpha()}
        return frozenset(members)

    def _link(self, tree) -> tuple[bool, set[int], set[int]]:
        """Number the positions below ``tree``; returns whether it may be empty, and its first and last positions."""
        kind, inner = tree
        if kind == "set":
            self.chars.append(inner)
            self.follow.append(set())
            return False, {len(self.chars) - 1}, {len(self.chars) - 1}
        if kind == "or":
            linked = [self._link(x) for x in inner]
            return any(x[0] for x in linked), set().union(*(x[1] for x in linked)), set().union(*(x[2] for x in linked))
        if kind == "seq":
            empty, first, last = True, set(), set()
            for part in inner:
                part_empty, part_first, part_last = self._link(part)
                for p in last:
                    self.follow[p] |= part_first
                first = first | part_first if empty else first
                last = last | part_last if part_empty else part_last
                empty = empty and part_empty
            return empty, first, last
        empty, first, last = self._link(inner)
        if kind in "*+":
            for p in last:
                self.follow[p] |= first
        return empty or kind != "+", first, last


_OPEN = -1  # the state of a rule whose match has begun its tail


@dataclass(frozen=True)
class Automaton:
    """The combined automaton: ``table[state + byte class]`` is the next state; states are multiples of ``width``."""

    rules: tuple[Rule, ...]
    classes: bytes
    width: int
    table: list[int]
    opens: list[int] = field(repr=False)  # by state number: bit k is set while rule k is in its tail
    first_open: int
    start: int
    backward: list[tuple] = field(repr=False)

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """All matches as (kind, start, end) in code points, by start and then in the order of the rules."""
        if not text:
            return []
        data = text.encode("utf-8", "surrogatepass")
        table, opens, first_open, width = self.table, self.opens, self.first_open, self.width
        state, current, ends = self.start, 0, []
        for i, c in enumerate((data + b"\n").translate(self.classes)):
            state = table[state + c]
            if state >= first_open or current:
                now = opens[state // width]
                if now != current:
                    if closed := current & ~now:
                        ends.append((i, closed))
                    current = now
        if not ends:
            return []
        found, after = [], [0] * len(self.rules)
        for end, closed in ends:
            for k, rule in enumerate(self.rules):
                if closed >> k & 1:
                    start, tail_start = self._start(k, data, after[k], end)
                    after[k] = end
                    if end - tail_start >= rule.min_tail:
                        found.append((start, k, end))
        found.sort()
        if len(data) == len(text):
            return [(self.rules[k].kind, start, end) for start, k, end in found]
        points = _code_points(data, sorted({x for start, _, end in found for x in (start, end)}))
        return [(self.rules[k].kind, points[start], points[end]) for start, k, end in found]

    def _start(self, k: int, data: bytes, floor: int, end: int) -> tuple[int, int]:
        """Leftmost start at or after ``floor`` of rule k's match ending at ``end``, and where its tail starts."""
        tail, chars, before, first, last = self.backward[k]
        live: dict[int, int] = {}  # head positions that may match next, with the tail start each leads to
        in_tail, best = True, (end, end)
        for at in range(end - 1, floor - 1, -1):
            c = data[at]
            matched = {p: t for p, t in live.items() if c in chars[p]}
            best = min(((at, t) for p, t in matched.items() if p in first), default=best)
            live = {}
            for p, t in matched.items():
                for q in before[p]:
                    live[q] = min(t, live.get(q, t))
            in_tail = in_tail and c in tail
            if in_tail:
                live.update(dict.fromkeys(last, at))
            elif not live:
                break
        return best


def _code_points(data: bytes, offsets: Sequence[int]) -> dict[int, int]:
    """Code-point offsets of sorted byte offsets, decoding the text once."""
    out, at, points = {}, 0, 0
    for x in offsets:
        points += len(data[at:x].decode("utf-8", "surrogatepass"))
        out[x], at = points, x
    return out


def compile_rules(rules: Sequence[Rule]) -> Automaton:
    """One minimised automaton for all rules; every head must match at least one character."""
    heads = [_Positions(r.head, r.ignore_case) for r in rules]
    tails = [_Positions(r.tail, r.ignore_case).chars[0] for r in rules]
    sets = list({s for h in heads for s in h.chars} | set(tails))
    signature: dict[tuple, int] = {}
    classes = bytes(signature.setdefault(tuple(b in s for s in sets), len(signature)) for b in range(256))
    sample = {c: b for b, c in enumerate(classes)}

    def step_rule(k: int, state, byte: int):
        """``state``: the head positions just matched, or _OPEN."""
        head, tail = heads[k], tails[k]
        if state == _OPEN:
            if byte in tail:
                return _OPEN
            state = frozenset()
        if byte in tail and not state.isdisjoint(head.last):
            return _OPEN
        return frozenset(
            q for q in head.first.union(*(head.follow[p] for p in state)) if byte in head.chars[q]
        )

    start = tuple(frozenset() for _ in rules)
    number, order, moves = {start: 0}, [start], []
    stepped: dict[tuple, object] = {}
    for state in order:  # grows while new combinations of states turn up
        row = []
        for c in range(len(signature)):
            following = []
            for k, own in enumerate(state):
                key = (k, own, c)
                if key not in stepped:
                    stepped[key] = step_rule(k, own, sample[c])
                following.append(stepped[key])
            following = tuple(following)
            if following not in number:
                number[following] = len(order)
                order.append(following)
            row.append(number[following])
        moves.append(row)

    opens = [sum(1 << k for k, own in enumerate(state) if own == _OPEN) for state in order]
    block, count = _numbered(opens)
    while True:  # states stay together while all their moves lead to the same blocks
        finer, finer_count = _numbered([(block[s], *(block[t] for t in row)) for s, row in enumerate(moves)])
        if finer_count == count:
            break
        block, count = finer, finer_count

    member = {b: s for s, b in enumerate(block)}
    ranked = sorted(member, key=lambda b: (opens[member[b]] > 0, b))  # states inside a match come last
    place = {b: i for i, b in enumerate(ranked)}
    width = len(signature)
    backward = [
        (tails[k], h.chars, [{p for p, f in enumerate(h.follow) if q in f} for q in range(len(h.chars))], h.first, h.last)
        for k, h in enumerate(heads)
    ]
    return Automaton(
        rules=tuple(rules),
        classes=classes,
        width=width,
        table=[place[block[t]] * width for b in ranked for t in moves[member[b]]],
        opens=[opens[member[b]] for b in ranked],
        first_open=width * sum(opens[member[b]] == 0 for b in ranked),
        start=place[block[0]] * width,
        backward=backward,
    )


def _numbered(keys: Sequence) -> tuple[list[int], int]:
    seen: dict = {}
    return [seen.setdefault(k, len(seen)) for k in keys], len(seen)
