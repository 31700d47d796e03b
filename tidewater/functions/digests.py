"""SHA-256 that one task begins and another goes on with."""

from __future__ import annotations

import _hashlib
import ctypes
from functools import cache


@cache
def _openssl() -> ctypes.CDLL:
    """The OpenSSL library that Python's own ``hashlib`` is linked with."""
    lib = ctypes.CDLL(_hashlib.__file__)
    lib.SHA256_Update.argtypes = [ctypes.c_void_p, ctypes.c_char_p, ctypes.c_size_t]
    lib.SHA256_Final.argtypes = [ctypes.c_char_p, ctypes.c_void_p]
    return lib


class Sha256:
    """Like ``hashlib.sha256``, but ``state`` is a short string of bytes from which another process can go on."""

    def __init__(self, state: bytes | None = None):
        self._context = ctypes.create_string_buffer(state or bytes(112), 112)  # OpenSSL's SHA256_CTX
        if state is None:
            _openssl().SHA256_Init(self._context)

    def update(self, data: bytes) -> None:
        _openssl().SHA256_Update(self._context, data, len(data))

    @property
    def state(self) -> bytes:
        return self._context.raw

    def hexdigest(self) -> str:
        digest = ctypes.create_string_buffer(32)
        _openssl().SHA256_Final(digest, ctypes.create_string_buffer(self.state, 112))
        return digest.raw.hex()
