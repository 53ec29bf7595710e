"""A made-up web service behind a real HTTP client, with no socket between them."""

import io
import sys
import time
from dataclasses import dataclass
from http.client import HTTPConnection
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOST = "https://feed.test.invalid"


@dataclass
class FakeService:
    """Gives each target's replies in turn, and the last one from then on.

    A reply is a status with its body, redirect location or seconds to wait, or None for a
    timeout. Requests are logged to a file, which tasks and tests share.
    """

    log: Path
    replies: dict[str, list[tuple[int, str] | None]]

    def connect(self, scheme: str, host: str, timeout: float) -> HTTPConnection:
        connection = HTTPConnection(host, timeout=timeout)
        connection.auto_open, connection.sock = False, _FakeConnection(self)
        return connection

    def requests(self) -> list[tuple[float, str, int]]:
        """Each request's time, target and number on its connection, in order of time."""
        lines = map(str.split, self.log.read_text().splitlines())
        return sorted(
            (float(moment), target, int(number)) for moment, target, number in lines
        )


@dataclass
class _FakeConnection:
    service: FakeService
    target: str = ""
    uses: int = 0

    def sendall(self, request: bytes) -> None:
        self.target, self.uses = request.decode().split()[1], self.uses + 1
        with self.service.log.open("a") as log:
            log.write(f"{time.time()} {self.target} {self.uses}\n")

    def makefile(self, mode: str) -> io.BytesIO:
        asked = sum(target == self.target for _, target, _ in self.service.requests())
        reply = self.service.replies.get(self.target, [(404, "")])[:asked][-1]
        if reply is None:
            raise TimeoutError
        status, text = reply
        name = {307: "Location", 429: "Retry-After"}.get(status)
        header, body = (f"{name}: {text}\r\n", b"") if name else ("", text.encode())
        head = f"HTTP/1.1 {status} -\r\n{header}Content-Length: {len(body)}\r\n\r\n"
        return io.BytesIO(head.encode() + body)

    def close(self) -> None:
        pass
