"""Per-value JSON helpers that Spark's built-in functions cannot express exactly.

Spark's variant type sorts object keys and rewrites numbers, and ``to_json`` has no
indented layout, so printing a configuration as it was written, or rewriting values
under given keys, needs a parser that keeps key order and number text. This module is
that small helper. It is pure Python with no imports from the package, so the Arrow
UDFs in ``confsift.functions.udfs`` ship it to executors by value.

Values: ``Obj`` (ordered key/value pairs), ``list``, ``str``, ``Num`` (number source
text), ``True``/``False``/``None``. ``MISSING`` marks text that is not exactly one
JSON value (duplicate keys, NaN and Infinity are rejected).
"""

from __future__ import annotations

import hashlib
import json
import re
import sys


class Num(str):
    """A JSON number, kept as its source text."""


class Obj(list):
    """A JSON object as an ordered list of (key, value) pairs."""


class _Missing:
    def __repr__(self):
        return "MISSING"


MISSING = _Missing()


def _pairs(pairs):
    if len({k for k, _ in pairs}) != len(pairs):
        raise ValueError("duplicate key")
    return Obj(pairs)


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


# Levels of nesting that are read. The functions below call themselves once or twice for each.
MAX_DEPTH = 3_000
BRACKETS = re.compile(r'"(?:[^"\\]|\\.)*+"|[\[{]|[\]}]', re.S)


def depth(text) -> int:
    """The deepest nesting of brackets outside strings."""
    now = most = 0
    for m in BRACKETS.finditer(text):
        if m[0] in "[{":
            now += 1
            most = max(most, now)
        elif m[0] in "]}":
            now -= 1
    return most


def parse(text, pairs=_pairs, number=Num):
    """The value of a text holding exactly one JSON value, else ``MISSING``. Texts that nest
    deeper than ``MAX_DEPTH`` levels count as not readable. ``pairs`` makes objects of their
    key/value pairs, ``number`` numbers of their text."""
    if text is None:
        return MISSING
    if text.count("[") + text.count("{") > 200:
        if depth(text) > MAX_DEPTH:
            return MISSING
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 5 * MAX_DEPTH))
    try:
        return json.loads(text, object_pairs_hook=pairs, parse_float=number, parse_int=number,
                          parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return MISSING


# Printing ---------------------------------------------------------------------------

_esc_ascii = json.encoder.encode_basestring_ascii
HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def writable(s: str) -> str:
    """Halves of UTF-16 pairs that stand alone can't be written as UTF-8; they become \\uXXXX."""
    return HALF_CHARACTER.sub(lambda m: f"\\u{ord(m[0]):04x}", s)


def _esc_plain(s: str) -> str:
    return writable(json.encoder.encode_basestring(s))


def _scalar(v, esc):
    if isinstance(v, Num):
        return str.__str__(v)
    if isinstance(v, str):
        return esc(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    return "null"


def compact(v, ascii_only: bool = False) -> str:
    """No white space between tokens, keys in source order, numbers as written.
    Strings escape only '"', '\\' and control characters unless ``ascii_only``."""
    esc = _esc_ascii if ascii_only else _esc_plain
    if isinstance(v, Obj):
        return "{" + ",".join(esc(k) + ":" + compact(x, ascii_only) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x, ascii_only) for x in v) + "]"
    return _scalar(v, esc)


def pretty(v, level: int = 0) -> str:
    """The layout of Python's ``json.dumps(v, indent=2)``: non-ASCII as \\uXXXX,
    ': ' after keys, but numbers as written in the source."""
    if isinstance(v, Obj):
        if not v:
            return "{}"
        pad = "\n" + "  " * (level + 1)
        body = ("," + pad).join(_esc_ascii(k) + ": " + pretty(x, level + 1) for k, x in v)
        return "{" + pad + body + "\n" + "  " * level + "}"
    if isinstance(v, list):
        if not v:
            return "[]"
        pad = "\n" + "  " * (level + 1)
        body = ("," + pad).join(pretty(x, level + 1) for x in v)
        return "[" + pad + body + "\n" + "  " * level + "]"
    return _scalar(v, _esc_ascii)


def item_text(config_json, config_row_json, job_start_at):
    """One fetch item printed alone: the configuration, its row ({} when NULL or
    empty) and the start time with 'Z' as '+00:00' (left out when NULL or empty).
    None when a JSON text does not parse."""
    cfg = parse(config_json)
    row = Obj() if config_row_json is None or config_row_json == "" else parse(config_row_json)
    if cfg is MISSING or row is MISSING:
        return None
    item = Obj([("config_json", cfg), ("config_row_json", row)])
    if job_start_at:
        item.append(("job_start_at", job_start_at.replace("Z", "+00:00")))
    return pretty(item)


# Inspection -------------------------------------------------------------------------

def truthy(v) -> bool:
    """Python truthiness of a parsed value: false for a missing value, null, false,
    0, "", [] and {}."""
    if v is MISSING or v is None or v is False:
        return False
    if isinstance(v, Num):
        return number(v) != "0"
    if isinstance(v, (str, list)):
        return len(v) > 0
    return True


def _below(prefix: str | None, key: str) -> str:
    return key if prefix is None else f"{prefix}.{key}"


def leaf_paths(v, prefix: str | None = None, out: set | None = None) -> set:
    """Paths of every scalar, empty object and empty array: keys joined by '.', '[]'
    appended per array level."""
    out = set() if out is None else out
    if isinstance(v, Obj) and v:
        for k, x in v:
            leaf_paths(x, _below(prefix, k), out)
    elif isinstance(v, list) and not isinstance(v, Obj) and v:
        for x in v:
            leaf_paths(x, (prefix or "") + "[]", out)
    else:
        out.add(writable(prefix or ""))
    return out


def leaf_tokens(v, prefix: str | None = None, out: set | None = None) -> set:
    """'<leaf path>=<leaf value printed compactly>' for every leaf."""
    out = set() if out is None else out
    if isinstance(v, Obj) and v:
        for k, x in v:
            leaf_tokens(x, _below(prefix, k), out)
    elif isinstance(v, list) and not isinstance(v, Obj) and v:
        for x in v:
            leaf_tokens(x, (prefix or "") + "[]", out)
    else:
        out.add(writable(prefix or "") + "=" + compact(v))
    return out


def key_paths(v) -> set:
    """A digest for each sequence of object keys from the top down. Array positions don't count, and
    what lies below a key starting with '#' is left out."""
    out, todo = set(), [(v, "")]
    while todo:
        x, above = todo.pop()
        if isinstance(x, Obj):
            for k, below in x:
                path = hashlib.blake2b(f"{above}/{k}".encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()
                out.add(path)
                if not k.startswith("#"):
                    todo.append((below, path))
        elif isinstance(x, list):
            todo += [(below, above) for below in x]
    return out


def string_values(v) -> list:
    """Every string value at any depth, repeats included; keys and numbers don't count."""
    out, todo = [], [v]
    while todo:
        x = todo.pop()
        if isinstance(x, Obj):
            todo += [below for _, below in x]
        elif isinstance(x, list):
            todo += x
        elif isinstance(x, str) and not isinstance(x, Num):
            out.append(writable(x))
    return out


def has_content(v) -> bool:
    """True when some scalar leaf is neither null nor the empty string."""
    if isinstance(v, Obj):
        return any(has_content(x) for _, x in v)
    if isinstance(v, list):
        return any(has_content(x) for x in v)
    return v is not None and v != ""


def number(v: str) -> str:
    """Text equal for numbers of equal value, however long: the digits without zeros at either end,
    and the power of ten of the last one."""
    sign, whole, part, power = re.fullmatch(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?", str.__str__(v)).groups()
    digits = (whole + (part or "")).lstrip("0")
    kept = digits.rstrip("0")
    return f"{sign}{kept}e{_power(power) - len(part or '') + len(digits) - len(kept)}" if kept else "0"


def _power(text: str | None) -> int:
    """An exponent; beyond 18 digits all are the same to everyone."""
    return 0 if not text else int(text) if len(text) < 20 else int(text[:19])


def canonical(v) -> str:
    """Text equal for values equal as JSON: keys sorted, white space dropped, numbers
    by value, strings exact, arrays in order."""
    if isinstance(v, Obj):
        return "{" + ",".join(_esc_ascii(k) + ":" + canonical(x) for k, x in sorted(v, key=lambda p: p[0])) + "}"
    if isinstance(v, list):
        return "[" + ",".join(canonical(x) for x in v) + "]"
    if isinstance(v, Num):
        return number(v)
    return _scalar(v, _esc_ascii)


def fingerprint(*values) -> str:
    return hashlib.sha256("\x00".join(canonical(v) for v in values).encode("utf-8", "surrogatepass")).hexdigest()


# Secrets ------------------------------------------------------------------------------

SECRET = "<secret>"
REDACTED = "<redacted>"

# Key-name fragments of plainly named secrets, matched after lower-casing and
# removing '_' and '-'.
REDACT_KEY_PARTS = ("password", "passwd", "token", "secret", "apikey", "privatekey",
                    "certificate", "authorization")
AUDIT_KEY_PARTS = ("password", "token", "secret", "apikey", "privatekey", "certificate",
                   "authorization")

URL_CREDENTIALS = re.compile(r"://[^/@\s]*:[^/@\s]*@")
BEARER = re.compile(r"(?i)^bearer ")


def _norm_key(k: str) -> str:
    return k.lower().replace("_", "").replace("-", "")


def secret_key(k: str, parts=REDACT_KEY_PARTS) -> bool:
    return not k.startswith("#") and any(p in _norm_key(k) for p in parts)


def secret_value(s: str) -> bool:
    return "-----BEGIN" in s or bool(BEARER.match(s)) or bool(URL_CREDENTIALS.search(s))


def mask_marked(v):
    """Values of keys starting with '#' become "<secret>". Returns (value, count)."""
    if isinstance(v, Obj):
        out, n = Obj(), 0
        for k, x in v:
            if k.startswith("#"):
                out.append((k, SECRET))
                n += 1
            else:
                y, m = mask_marked(x)
                out.append((k, y))
                n += m
        return out, n
    if isinstance(v, list):
        res = [mask_marked(x) for x in v]
        return [y for y, _ in res], sum(m for _, m in res)
    return v, 0


def redact(v):
    """After masking: values of plainly named secret keys, then secret-looking strings,
    become "<redacted>". Marked keys keep "<secret>". Returns (value, count)."""
    if isinstance(v, Obj):
        out, n = Obj(), 0
        for k, x in v:
            if k.startswith("#"):
                out.append((k, x))
            elif secret_key(k):
                out.append((k, REDACTED))
                n += 1
            else:
                y, m = redact(x)
                out.append((k, y))
                n += m
        return out, n
    if isinstance(v, list):
        res = [redact(x) for x in v]
        return [y for y, _ in res], sum(m for _, m in res)
    if isinstance(v, str) and not isinstance(v, Num) and secret_value(v):
        return REDACTED, 1
    return v, 0


def secret_flags(v):
    """(marked key present, plainly named secret key present, URL credentials present)."""
    marked = plain = url = False
    stack = [v]
    while stack:
        x = stack.pop()
        if isinstance(x, Obj):
            for k, y in x:
                if k.startswith("#"):
                    marked = True
                elif secret_key(k, AUDIT_KEY_PARTS):
                    plain = True
                stack.append(y)
        elif isinstance(x, list):
            stack.extend(x)
        elif isinstance(x, str) and not isinstance(x, Num) and URL_CREDENTIALS.search(x):
            url = True
    return marked, plain, url


def unmasked_marked(v) -> int:
    """Values under '#' keys, at any depth, that are not the string "<secret>"."""
    n = 0
    stack = [v]
    while stack:
        x = stack.pop()
        if isinstance(x, Obj):
            for k, y in x:
                if k.startswith("#"):
                    if not (isinstance(y, str) and not isinstance(y, Num) and y == SECRET):
                        n += 1
                else:
                    stack.append(y)
        elif isinstance(x, list):
            stack.extend(x)
    return n


# Shortening and generic names ---------------------------------------------------------

def collapse(v, keep_all: bool = False, keep_key: str = "processors"):
    """Arrays keep only their first element, recursively, except anywhere below a key
    named ``keep_key``, where everything is kept."""
    if keep_all:
        return v
    if isinstance(v, Obj):
        return Obj((k, collapse(x, k == keep_key, keep_key)) for k, x in v)
    if isinstance(v, list):
        return [collapse(x, False, keep_key) for x in v[:1]]
    return v


# Key names (lower-cased, '_' and '-' removed) whose string values are names of
# companies or people, and the generic values that replace them.
COMPANY_KEYS = ("company", "companyname", "organization", "organisation", "org", "orgname",
                "tenant", "account", "accountname", "customer", "customername")
PERSON_KEYS = ("user", "username", "login", "owner", "author", "contact", "contactname",
               "fullname", "firstname", "lastname", "person", "sender", "sendername",
               "recipient", "recipientname", "db_user", "dbuser")
HOST_KEYS = ("host", "hostname", "server", "servername", "domain", "endpointhost")
GENERIC_COMPANY = "Company"
GENERIC_PERSON = "John Doe"
GENERIC_EMAIL = "john.doe@example.com"
GENERIC_HOST = "example.com"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
URL_HOST = re.compile(r"(?i)(\b[a-z][a-z0-9+.-]*://)(?:([^/?#@\s]*)@)?(\[[0-9a-f:.]+\]|[^/?#:@\s]+)")
IP_ADDRESS = re.compile(r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w.]*[0-9])")
GENERIC_IP = "192.0.2.1"  # reserved for examples


def generic_string(s: str) -> str:
    """URL hosts, with the user before them, e-mail and IP addresses inside a string become generic ones."""
    kept = []

    def host(m):
        kept.append(m[1] + ("user@" if m[2] is not None else "") + GENERIC_HOST)
        return f"\x00{len(kept) - 1}\x00"

    s = IP_ADDRESS.sub(GENERIC_IP, EMAIL.sub(GENERIC_EMAIL, URL_HOST.sub(host, s.replace("\x00", ""))))
    return re.sub("\x00([0-9]+)\x00", lambda m: kept[int(m[1])], s)


def generic_names(v, key: str | None = None):
    """Names of companies, people and hosts become 'Company', 'John Doe' and
    'example.com'; e-mail addresses and URL hosts in any string are replaced too.
    Masked and redacted values are left alone."""
    if isinstance(v, Obj):
        return Obj((k, generic_names(x, k)) for k, x in v)
    if isinstance(v, list):
        return [generic_names(x, key) for x in v]
    if isinstance(v, str) and not isinstance(v, Num) and v not in (SECRET, REDACTED):
        nk = _norm_key(key) if key else ""
        if nk in COMPANY_KEYS:
            return GENERIC_COMPANY
        if nk in PERSON_KEYS:
            return GENERIC_EMAIL if EMAIL.fullmatch(v) else GENERIC_PERSON
        if nk in HOST_KEYS:
            return GENERIC_HOST
        return generic_string(v)
    return v


def sanitize(v):
    """The full rewrite for examples: mask marked keys, redact secrets, make names
    generic, then collapse repeated entities (processors kept whole)."""
    v, _ = mask_marked(v)
    v, _ = redact(v)
    v = generic_names(v)
    return collapse(v)
