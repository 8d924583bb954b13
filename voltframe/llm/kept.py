"""A bounded store for values that a task would otherwise compute again and again."""

from __future__ import annotations

from collections.abc import Callable


class Kept(dict):
    """``make(key)`` of the keys met lately.

    Keys are strings or bytes.  A full store becomes the older generation and
    a new one starts; keys that come up again move over, so frequent ones
    stay.  At most ``2 * most`` values are held, and none for keys longer than
    ``longest``, so memory has a bound whatever the texts hold.
    """

    def __init__(self, make: Callable, most: int = 150_000, longest: int = 64):
        super().__init__()
        self.make, self.most, self.longest = make, most, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
