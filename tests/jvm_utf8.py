"""A brute-force model of the JVM's lenient UTF-8 decoder, for property tests.

It follows the decoder's documented rules: well-formed sequences decode; an
ill-formed sequence becomes one U+FFFD for its maximal well-formed prefix
(a lead byte plus valid continuations), except that an overlong or
above-U+10FFFF four-byte form is replaced byte by byte and a complete
three-byte encoded surrogate becomes a single U+FFFD.
"""

REPL = "�"


def _cont(b):
    return 0x80 <= b <= 0xBF


def decode(data: bytes) -> str:
    out = []
    i, n = 0, len(data)
    while i < n:
        b1 = data[i]
        if b1 < 0x80:
            out.append(chr(b1))
            i += 1
        elif 0xC2 <= b1 <= 0xDF:
            if i + 1 < n and _cont(data[i + 1]):
                out.append(chr(((b1 & 0x1F) << 6) | (data[i + 1] & 0x3F)))
                i += 2
            else:
                out.append(REPL)
                i += 1
        elif 0xE0 <= b1 <= 0xEF:
            b2 = data[i + 1] if i + 1 < n else None
            if b2 is None:
                out.append(REPL)
                i += 1
                continue
            second_ok = _cont(b2) and not (b1 == 0xE0 and b2 < 0xA0)
            if not second_ok:
                out.append(REPL)
                i += 1
                continue
            b3 = data[i + 2] if i + 2 < n else None
            if b3 is None:
                out.append(REPL)
                i += 2
                continue
            if not _cont(b3):
                out.append(REPL)
                i += 2
                continue
            cp = ((b1 & 0x0F) << 12) | ((b2 & 0x3F) << 6) | (b3 & 0x3F)
            out.append(REPL if 0xD800 <= cp <= 0xDFFF else chr(cp))
            i += 3
        elif 0xF0 <= b1 <= 0xF4:
            b2 = data[i + 1] if i + 1 < n else None
            if b2 is None:
                out.append(REPL)
                i += 1
                continue
            if (not _cont(b2)) or (b1 == 0xF0 and b2 < 0x90) or (b1 == 0xF4 and b2 > 0x8F):
                out.append(REPL)
                i += 1
                continue
            b3 = data[i + 2] if i + 2 < n else None
            if b3 is None or not _cont(b3):
                out.append(REPL)
                i += 2
                continue
            b4 = data[i + 3] if i + 3 < n else None
            if b4 is None or not _cont(b4):
                out.append(REPL)
                i += 3
                continue
            cp = ((b1 & 0x07) << 18) | ((b2 & 0x3F) << 12) | ((b3 & 0x3F) << 6) | (b4 & 0x3F)
            out.append(chr(cp))
            i += 4
        else:
            out.append(REPL)
            i += 1
    return "".join(out)


def repair(data: bytes) -> bytes:
    return decode(data).encode("utf-8")


def well_formed_prefix(data: bytes) -> int:
    """Length of the longest prefix that is well-formed UTF-8 (where strict decoding fails)."""
    try:
        data.decode("utf-8", errors="strict")
        return len(data)
    except UnicodeDecodeError as exc:
        return exc.start


def well_formed_prefix_brute_force(data: bytes) -> int:
    """Length of the longest well-formed prefix, by trying every prefix."""
    best = 0
    for end in range(len(data) + 1):
        try:
            data[:end].decode("utf-8", errors="strict")
            best = end
        except UnicodeDecodeError:
            pass
    return best
