"""Required parts of a regular expression, used as cheap pre-filters.

A rule's regex runs on every segment, yet most segments hold no match. When
every match of a pattern must contain some plain substring, `contains`
rejects hopeless segments far faster than the regex engine; when it must
contain a run of adjacent characters from known classes (such as an upper-case
letter followed by a digit), a regex of just that run is still much cheaper
than the full pattern with its look-arounds and alternatives.

The analysis is deliberately conservative: it only looks at the top-level
sequence of the pattern and stops at anything it does not understand, so
every part it returns is required. An empty result means "no pre-filter".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that stand for themselves at the top level of a Java regex.
_PLAIN = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_:-/@=',;<>!%&#~ \"")
# Escaped punctuation that stands for the character itself.
_ESCAPED_PLAIN = set(".:-/@=',;<>!%&#~ \"()[]{}*+?|^$\\_")
# Escapes of predefined character classes.
_CLASS_ESCAPES = set("dDwWsS")
# Zero-width group openings: they constrain the context but consume nothing.
_LOOKAROUND = ("(?<!", "(?<=", "(?=", "(?!")


@dataclass(frozen=True)
class _Atom:
    source: str  # regex text matching exactly one character
    char: str | None  # the character itself when the atom is a plain literal


def _skip_class(p: str, i: int) -> int:
    """Index just after the character class that starts at p[i] == '['."""
    depth = 0
    j = i
    first = True
    while j < len(p):
        c = p[j]
        if c == "\\":
            j += 2
            first = False
            continue
        if c == "[":
            depth += 1
            j += 1
            if j < len(p) and p[j] == "^":
                j += 1
            first = True
            continue
        if c == "]" and not first:
            depth -= 1
            j += 1
            if depth == 0:
                return j
            continue
        first = False
        j += 1
    raise ValueError("unbalanced character class")


def _skip_group(p: str, i: int) -> int:
    """Index just after the group that starts at p[i] == '('."""
    depth = 0
    j = i
    while j < len(p):
        c = p[j]
        if c == "\\":
            j += 2
            continue
        if c == "[":
            j = _skip_class(p, j)
            continue
        if c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
            if depth == 0:
                return j + 1
        j += 1
    raise ValueError("unbalanced group")


def _quantifier(p: str, i: int) -> tuple[int, bool, int]:
    """(minimum, exact, index after) of the quantifier at p[i]; (1, True, i) when there is none."""
    if i >= len(p):
        return 1, True, i
    c = p[i]
    if c in "?*+":
        lo, exact, j = (0 if c in "?*" else 1), False, i + 1
    elif c == "{":
        close = p.find("}", i)
        if close < 0:
            raise ValueError("unbalanced quantifier")
        body = p[i + 1 : close]
        parts = body.split(",")
        lo = int(parts[0])
        exact = len(parts) == 1 or (parts[1] != "" and int(parts[1]) == lo)
        j = close + 1
    else:
        return 1, True, i
    if j < len(p) and p[j] in "?+":
        j += 1
    return lo, exact, j


def _has_top_level_alternation(p: str) -> bool:
    j = 0
    while j < len(p):
        c = p[j]
        if c == "\\":
            j += 2
            continue
        if c == "[":
            j = _skip_class(p, j)
            continue
        if c == "(":
            j = _skip_group(p, j)
            continue
        if c == "|":
            return True
        j += 1
    return False


def _top_level(p: str, i: int):
    """Yield (atom or None, minimum, exact, quantifier text) for each top-level element from p[i] on.

    None stands for an element that is not a single-character atom (a group,
    an anchor, a look-around); it separates runs of atoms.
    """
    while i < len(p):
        c = p[i]
        atom: _Atom | None = None
        if c == "\\":
            if i + 1 >= len(p):
                return
            e = p[i + 1]
            if e in "QE":
                return
            if e in _ESCAPED_PLAIN:
                atom = _Atom(p[i : i + 2], e)
            elif e in _CLASS_ESCAPES:
                atom = _Atom(p[i : i + 2], None)
            elif e in "bBAzZG":
                atom = None
            else:
                return
            nxt = i + 2
        elif c == "[":
            nxt = _skip_class(p, i)
            atom = _Atom(p[i:nxt], None)
        elif c == "(":
            if p.startswith("(?", i) and not p.startswith(("(?:", "(?>") + _LOOKAROUND, i):
                # An inline flag group changes how what follows matches: stop here.
                return
            nxt = _skip_group(p, i)
        elif c in "^$":
            nxt = i + 1
        elif c == ".":
            nxt = i + 1
            atom = _Atom(".", None)
        elif c in _PLAIN:
            nxt = i + 1
            atom = _Atom(("\\" + c) if not c.isalnum() and c != "_" else c, c)
        else:
            return
        lo, exact, after = _quantifier(p, nxt)
        yield atom, lo, exact, p[nxt:after]
        i = after


@dataclass(frozen=True)
class RequiredParts:
    """Substrings and character runs that every match contains."""

    literals: tuple[str, ...]
    runs: tuple[str, ...]
    folded: bool


def required_parts(pattern: str) -> RequiredParts:
    """Required literals (two characters or more) and required runs of character classes."""
    folded = pattern.startswith("(?i)")
    start = 4 if folded else 0
    try:
        if _has_top_level_alternation(pattern):
            return RequiredParts((), (), folded)
        elements = list(_top_level(pattern, start))
    except (ValueError, IndexError):
        return RequiredParts((), (), folded)
    literals: list[str] = []
    runs: list[str] = []
    lit = ""
    chain: list[_Atom] = []

    def close_lit():
        nonlocal lit
        if len(lit) >= 2:
            literals.append(lit)
        lit = ""

    def close_chain():
        nonlocal chain
        if len(chain) >= 2 and any(a.char is None for a in chain):
            runs.append("".join(a.source for a in chain))
        chain = []

    for atom, lo, exact, _ in elements:
        if atom is None or lo == 0:
            close_lit()
            close_chain()
            continue
        if exact:
            chain.extend([atom] * lo)
            if atom.char is not None:
                lit += atom.char * lo
            else:
                close_lit()
            continue
        # A repeated atom: its first `lo` copies extend what came before, its
        # last copy starts what comes after.
        chain.extend([atom] * lo)
        if atom.char is not None:
            lit += atom.char * lo
        close_lit()
        close_chain()
        chain = [atom]
        if atom.char is not None:
            lit = atom.char
    close_lit()
    close_chain()
    # Longer runs keep the quantifiers: consecutive top-level atoms consume
    # consecutive text, so every match contains a substring matching them.
    run: list[tuple[_Atom, int, str]] = []

    def close_run():
        nonlocal run
        required = [a for a, lo, _ in run if lo >= 1]
        if len(run) >= 2 and required and any(a.char is None for a, _, _ in run) and not any(q.endswith("+") and len(q) > 1 for _, _, q in run):
            runs.append("".join(a.source + q for a, _, q in run))
        run = []

    for atom, lo, _, quant in elements:
        if atom is None:
            close_run()
            continue
        run.append((atom, lo, quant))
    close_run()
    if folded:
        literals = [s.lower() for s in literals]
    return RequiredParts(tuple(literals), tuple(dict.fromkeys(runs)), folded)


def required_literals(pattern: str) -> tuple[list[str], bool]:
    """Plain substrings (two characters or more) that every match contains, and whether case is folded."""
    parts = required_parts(pattern)
    return list(parts.literals), parts.folded


def literal_guard(segment: Column, pattern: str) -> Column | None:
    """A cheap condition that holds for every segment in which `pattern` can match, or None.

    Literals are tested with `contains` (on the lower-cased text for a
    case-insensitive pattern, which can only widen the test); when there is no
    literal, the longest required run of character classes is tested with a
    small regex carrying the pattern's case flag.
    """
    parts = required_parts(pattern)
    subject = F.lower(segment) if parts.folded else segment
    cond = None
    for lit in parts.literals:
        term = subject.contains(lit)
        cond = term if cond is None else (cond & term)
    if cond is None and parts.runs:
        run = max(parts.runs, key=len)
        cond = segment.rlike(("(?i)" if parts.folded else "") + run)
    return cond
