"""Errors raised by report jobs when an argument is refused."""


class JobRefused(Exception):
    """A report refused its arguments.

    Carries the numeric ``status`` and the ``reason`` token of the failed
    guard, so callers can tell an unknown class (-1) from an unknown rider
    (-2) without parsing the message.
    """

    def __init__(self, status: int, reason: str, message: str):
        super().__init__(message)
        self.status = status
        self.reason = reason
