"""The error that jobs raise when a precondition or verification check fails."""


class Refused(RuntimeError):
    """A failed check stopped a job from reading, writing or publishing. Previously published data is unchanged."""


def require(condition: object, message: str) -> None:
    """Raise `Refused` with `message` if `condition` is falsy."""
    if not condition:
        raise Refused(message)
