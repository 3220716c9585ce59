"""Cheapest edits that put a conversation's turns in order, by the auction algorithm for shortest paths.

A node is (turns done, role written last); arcs are the edits of the next turn. The auction grows a path from its origin:
where the price of the path's end is below the cheapest way on, the price rises to it and the path steps back, else the
path goes on that way. Prices only rise and never exceed the cost that is left, so the path that arrives is a cheapest
one. All cheapest paths then consist of arcs whose cost equals the fall in price, and the first of these by its edits'
letters is traced.
"""

from __future__ import annotations

from functools import lru_cache

#: Role written last: none, system, user, assistant. A turn's role is its initial's place here, 0 for others.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: A turn's code is its role plus these.
TRUNCATED, USELESS = 4, 8
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
NEVER = 1 << 60
#: A conversation may end empty or with an assistant.
ENDS = (0, NEVER, NEVER, 0)
#: What it costs to end after each role, once only insertions can help.
COSTS_TO_END = (0, 2 * INSERT, INSERT, 0)
_FOLLOWER = (USER, USER, ASSISTANT, USER)


def _arcs(codes: bytes, after: tuple[int, ...], closed: bool) -> list[list[tuple[str, int, int]]]:
    """Arcs (letter, cost, node) by node, letters ascending; the last node is the end."""
    end = 4 * (len(codes) + 1)
    arcs = []
    for i in range(len(codes) + 1):
        for last in range(4):
            follower, here = _FOLLOWER[last], []
            if i == len(codes) and after[last] < NEVER:
                here.append(("", after[last], end))
            if i < len(codes):
                here.append(("D", DELETE, 4 * (i + 1) + last))
            if i < len(codes) or closed:
                here.append(("I", INSERT, 4 * i + follower))
            if i < len(codes) and not codes[i] & USELESS:
                role, more = codes[i] & 3, CUT_SHORT if codes[i] & TRUNCATED else 0
                if role == follower or (role == SYSTEM and last == NONE):
                    here.append(("K", more, 4 * (i + 1) + role))
                if role != follower:
                    here.append(("R", REROLE + more, 4 * (i + 1) + follower))
            arcs.append(here)
    arrives = {end}  # the auction needs a way on from every node that it may reach
    for i in reversed(range(len(codes) + 1)):
        for node in 2 * tuple(range(4 * i, 4 * i + 4)):
            if any(to in arrives for _, _, to in arcs[node]):
                arrives.add(node)
    return [[arc for arc in here if arc[2] in arrives] for here in arcs] + [[]]


def _auction(arcs: list, prices: list[int], origin: int) -> int:
    """Raises ``prices`` until a path from ``origin`` arrives at the last node; its cost, or NEVER without a way."""
    if not arcs[origin]:
        return NEVER
    path, end = [origin], len(arcs) - 1
    while path[-1] != end:
        node = path[-1]
        cheapest, on = min((cost + prices[to], to) for _, cost, to in arcs[node])
        if prices[node] < cheapest:
            prices[node] = cheapest
            if len(path) > 1:
                path.pop()
        else:
            path.append(on)
    return prices[origin] - prices[end]


def _first_prices(codes: bytes) -> list[int]:
    """Costs that no path can avoid: faulty turns are deleted at least."""
    left = [0]
    for code in reversed(codes):
        left.append(left[-1] + (DELETE if code & (USELESS | TRUNCATED) else 0))
    return [p for p in reversed(left) for _ in range(4)] + [0]


@lru_cache(1 << 12)
def crossing_costs(codes: bytes) -> tuple[tuple[int, ...], ...]:
    """Cheapest way through ``codes`` from each role written before them to each role written last."""
    found = []
    for last in range(4):
        after = tuple(0 if r == last else NEVER for r in range(4))
        arcs, prices = _arcs(codes, after, closed=False), _first_prices(codes)
        found.append([_auction(arcs, prices, start) for start in range(4)])
    return tuple(zip(*found))


@lru_cache(1 << 14)
def cheapest_edits(codes: bytes, after: tuple[int, ...] = ENDS, closed: bool = True,
                   starts: tuple[int, ...] = (NONE,)) -> tuple[tuple[int, str, int], ...]:
    """(cost, letters, role written last) from each role in ``starts``; ties go to the first letters in ASCII order.

    ``after`` is the cost of what follows each role; only a ``closed`` end takes insertions after the last turn.
    """
    arcs, prices = _arcs(codes, after, closed), _first_prices(codes)
    found = []
    for start in starts:
        cost = _auction(arcs, prices, start)
        path, dead = [(start, iter(arcs[start]))], set()
        letters: list[str] = []
        while path[-1][0] != len(arcs) - 1:
            node, left = path[-1]
            for letter, price, to in left:
                if to not in dead and prices[node] == price + prices[to]:
                    path.append((to, iter(arcs[to])))
                    letters.append(letter)
                    break
            else:  # arcs can also be tight on ways that don't arrive
                dead.add(node)
                path.pop()
                letters.pop()
        found.append((cost, "".join(letters), path[-2][0] % 4))
    return tuple(found)
