"""The inventory rules for one item, applied to its events in order.

This is the only per-row Python in shopflow.  Whether a purchase is accepted
depends on which earlier purchases were, so the rules are a sequential fold
per item and cannot be written as a running aggregate.  Money is handled as
integer ten-thousandths, so every comparison and sum is exact.

Rules, first match wins:

purchase   item does not exist yet          -> unknown
           |price - offered| > tolerance     -> rejected
           qty > stock                       -> backordered; queued; reorder
                                                stock_initial - (qty - stock)
           otherwise                         -> accepted; stock -= qty; reorder
                                                stock_initial - stock when
                                                stock / stock_initial < threshold
shipment   item does not exist yet          -> created; stock = stock_initial = qty
           otherwise                         -> restocked; stock += qty
           both set the price to the marked-up unit cost.  After a restock,
           queued purchases, oldest first, are released when qty <= stock
           (stock -= qty, at the new price, no reorder); others keep waiting.

Null comparisons are false, as in SQL.
"""

from __future__ import annotations

import sys
from array import array
from dataclasses import dataclass, field
from itertools import compress

_NEVER = 2**64 - 1   # stands in the place of a released purchase's quantity; none is that large
_NO_TIME = -2**63


class WaitQueue:
    """Waiting purchases in arrival order, with a fast search for the next one that fits.

    A restock releases, oldest first, every waiting purchase whose quantity
    fits the stock left.  A plain list would be scanned whole on every
    restock, which is quadratic for a best-selling item whose queue only
    grows.  Here quantities sit in a min segment tree over arrival
    positions: "nothing fits" is one comparison with the root, and each
    release is found by one descent, so a restock costs O(k log n) for k
    releases.  Released slots are cleared, and the tree is rebuilt on the
    live entries once they are outnumbered, so memory follows the open
    queue.  Numbers are held in arrays, at a quarter of the memory of one
    tuple per purchase.
    """

    def __init__(self, entries=()):
        self._seq, self._ts, self._customers, quantities = array("q"), array("q"), [], array("Q")
        for seq, ts, qty, customer in entries:
            self._add(seq, ts, customer)
            quantities.append(qty)
        self._plant(quantities)

    def _add(self, seq, ts, customer):
        self._seq.append(seq)
        self._ts.append(_NO_TIME if ts is None else ts)
        self._customers.append(customer)

    def _plant(self, quantities, capacity: int = 1):
        """Build the tree over the quantities, with room for `capacity` of them."""
        cap = 1
        while cap < max(len(quantities), capacity):
            cap *= 2
        self._cap, self._live = cap, len(quantities)
        self._tree = tree = array("Q", [_NEVER]) * (2 * cap)
        tree[cap:cap + len(quantities)] = quantities
        for node in range(cap - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def _rebuild(self, capacity: int = 1):
        """Leave out what was released."""
        quantities = self._tree[self._cap:self._cap + len(self._seq)]
        if self._live < len(quantities):
            keep = [qty != _NEVER for qty in quantities]
            self._seq, self._ts = array("q", compress(self._seq, keep)), array("q", compress(self._ts, keep))
            self._customers = list(compress(self._customers, keep))
            quantities = array("Q", compress(quantities, keep))
        self._plant(quantities, capacity)

    def _row(self, i):
        ts = self._ts[i]
        return self._seq[i], None if ts == _NO_TIME else ts, self._tree[self._cap + i], self._customers[i]

    def _set(self, i, qty):
        tree = self._tree
        node = self._cap + i
        tree[node] = qty
        node >>= 1
        while node:
            left, right = tree[2 * node], tree[2 * node + 1]
            smaller = left if left < right else right
            if tree[node] == smaller:
                break  # nothing above changes either
            tree[node] = smaller
            node >>= 1

    def append(self, row) -> None:
        if len(self._seq) == self._cap:
            self._rebuild(capacity=2 * max(self._live, 1))
        seq, ts, qty, customer = row
        self._add(seq, ts, customer)
        self._live += 1
        self._set(len(self._seq) - 1, qty)

    def _first_fit(self, start, stock):
        """The first position at or after `start` whose qty fits `stock`, else -1."""
        tree, cap = self._tree, self._cap
        if start >= cap:
            return -1
        node = cap + start
        if tree[node] <= stock:
            return start
        while True:
            while node & 1:              # a right child: its parent's range ends here too
                if node == 1:
                    return -1
                node >>= 1
            node += 1                    # the range just to the right
            if tree[node] <= stock:
                break
        while node < cap:                # down to the leftmost leaf that fits
            node <<= 1
            if tree[node] > stock:
                node += 1
        return node - cap

    def release_fitting(self, stock):
        """Remove and yield, oldest first, each waiting row whose qty fits the stock left.

        The caller lowers the stock by each yielded qty before asking for
        the next; a row that did not fit never fits later in the same pass.
        """
        start = 0
        # However large the stock, released places don't fit it.
        while self._tree[1] <= min(stock, _NEVER - 1):
            i = self._first_fit(start, min(stock, _NEVER - 1))
            if i < 0:
                break
            row = self._row(i)
            self._customers[i] = None
            self._live -= 1
            self._set(i, _NEVER)
            stock -= row[2]
            start = i + 1
            yield row
        if self._live * 2 < len(self._seq):
            self._rebuild()

    def __iter__(self):
        return (self._row(i) for i in range(len(self._seq)) if self._tree[self._cap + i] != _NEVER)

    def __len__(self):
        return self._live

    def __bool__(self):
        return self._live > 0


OPENING, PURCHASE, SHIPMENT, WAITING = 0, 1, 2, 3

UNKNOWN, REJECTED, BACKORDERED, ACCEPTED = "unknown", "rejected", "backordered", "accepted"
CREATED, RESTOCKED, RELEASED = "created", "restocked", "released"


@dataclass
class ItemState:
    """What the shop knows about one item between events."""
    exists: bool = False
    name: str | None = None
    price: int | None = None
    stock: int | None = None
    stock_initial: int | None = None
    # Waiting purchases in arrival order: (order_seq, ts, qty, customer).
    queue: WaitQueue = field(default_factory=WaitQueue)


@dataclass
class Rules:
    tolerance: int = 1000        # 0.10 in ten-thousandths
    threshold: float = 0.25

    def is_low(self, stock, stock_initial) -> bool:
        if stock is None or not stock_initial:
            return False
        return stock / stock_initial < self.threshold

    def purchase(self, s: ItemState, seq, ts, qty, offered, customer, emit) -> None:
        if not s.exists:
            emit(seq, 0, ts, seq, None, UNKNOWN, customer, qty, None, None, None, None)
            return
        if s.price is not None and offered is not None and abs(s.price - offered) > self.tolerance:
            emit(seq, 0, ts, seq, s.name, REJECTED, customer, qty, s.price, s.stock, s.stock_initial, None)
            return
        if s.stock is not None and qty > s.stock:
            reorder = None if s.stock_initial is None else s.stock_initial - (qty - s.stock)
            # Waiting purchases of one customer share one copy of the customer text.
            s.queue.append((seq, ts, qty, sys.intern(customer) if isinstance(customer, str) else customer))
            emit(seq, 0, ts, seq, s.name, BACKORDERED, customer, qty, s.price, s.stock, s.stock_initial, reorder)
            return
        s.stock = None if s.stock is None else s.stock - qty
        reorder = s.stock_initial - s.stock if self.is_low(s.stock, s.stock_initial) else None
        emit(seq, 0, ts, seq, s.name, ACCEPTED, customer, qty, s.price, s.stock, s.stock_initial, reorder)

    def shipment(self, s: ItemState, seq, ts, name, qty, price, emit) -> None:
        if not s.exists:
            s.exists, s.name, s.stock, s.stock_initial, s.price = True, name, qty, qty, price
            emit(seq, 0, ts, None, s.name, CREATED, None, qty, s.price, s.stock, s.stock_initial, None)
            return
        s.stock = None if s.stock is None else s.stock + qty
        s.price = price
        emit(seq, 0, ts, None, s.name, RESTOCKED, None, qty, s.price, s.stock, s.stock_initial, None)
        if s.stock is None:
            return
        step = 0
        for order_seq, _ordered_ts, oqty, customer in s.queue.release_fitting(s.stock):
            s.stock -= oqty
            step += 1
            emit(seq, step, ts, order_seq, s.name, RELEASED, customer, oqty, s.price, s.stock,
                 s.stock_initial, None)
