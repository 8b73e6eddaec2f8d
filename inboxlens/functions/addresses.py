"""Column builders that turn raw address headers into normalized address text.

The parse works on the whole header string with a few codegen-friendly regex
passes, so enrichment is a narrow projection with no Python worker and no
array lambdas:

1. remove double-quoted strings (backslash escapes allowed) and parenthesized
   comments;
2. split on commas, trim spaces and drop empty items;
3. an item ``display name <x>`` whose display name holds no ``:`` or ``;``
   becomes ``x``; any other item is taken whole;
4. if any item is not a valid address the header yields no address at all;
5. addresses are lowercased and comma-joined, order and duplicates kept.

Hosts are the text after ``@``; the second-level domain of a host is the host
itself when it starts like an IPv4 address, else its last two labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repeated groups are possessive (*+): the regex engine then keeps no way back for
# each repetition, which would overflow the stack on long headers.

# Double-quoted strings (with backslash escapes) and parenthesized comments. Where one is
# left open, so is every later one of its kind: the rest is taken whole, as group 1, and not
# searched again from each of its characters.
QUOTED = r'"(?:[^"\\]|\\.)*+"'
COMMENT = r"\([^)]*+\)"
QUOTED_OR_COMMENT = "(?s)" + QUOTED + "|" + COMMENT + r'|(["(].*)'
OPEN_COMMENT_LEFT = "(?s)" + QUOTED + r'|(".*)'
OPEN_QUOTE_LEFT = "(?s)" + COMMENT + r"|(\(.*)"

# Characters allowed in the local part of an address (note U+2019, not ').
LOCAL_PART = r"[a-zA-Z0-9.!#$%&’*+/=?^_`{|}~-]+"

# Dot-separated host labels of ASCII letters, digits and hyphens.
HOST = r"[a-zA-Z0-9-]+(?:\.[a-zA-Z0-9-]+)*+"

ADDRESS = LOCAL_PART + "@" + HOST

# A comma-joined list of one or more valid addresses, nothing else.
ADDRESS_LIST = "^" + ADDRESS + "(?:," + ADDRESS + r")*+\z"

# A host that starts with four dot-separated groups of one to three digits.
IPV4_PREFIX = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"

# A header holding exactly one address, as ``name <address>`` with a display name that is
# plain, quoted or both, or bare: the common case, recognised in one pass. The address is group 1.
_PLAIN_NAME = r'[^",:;()<>]*+'
SINGLE_ADDRESS_HEADER = (
    "(?s)^(?:" + _PLAIN_NAME + "(?:" + QUOTED + _PLAIN_NAME + r")*+<(?=[^<>]*> *\z)| *+(?=[^<>]*\z))"
    "(" + ADDRESS + r")>? *\z"
)

# Item boundaries inside a comma-joined list.
_ITEM_START = r"(?<=^|,)"
_ITEM_END = r"(?=,|\z)"


def address_items(raw: Column) -> Column:
    """Comma-joined items of a header after removing quotes and comments.

    Items are trimmed of spaces, empty items are dropped and ``name <x>``
    items are reduced to ``x``. NULL stays NULL.
    """
    text = raw
    for pattern in (QUOTED_OR_COMMENT, OPEN_COMMENT_LEFT, OPEN_QUOTE_LEFT):
        text = F.regexp_replace(text, pattern, "$1")
    # A run of spaces and commas holding a comma separates two items.
    text = F.regexp_replace(text, "(?<![ ,]) *+,[ ,]*+", ",")
    # Spaces and a separator at either end belong to no item.
    text = F.btrim(text, F.lit(" ,"))
    return F.regexp_replace(
        text, _ITEM_START + r"[^,:;]*<([^<>,]*)>" + _ITEM_END, "$1"
    )


def normalized_addresses(raw: Column) -> Column:
    """Lowercased comma-joined addresses of a header, or ``''``.

    All or nothing: one invalid item empties the whole header. NULL, empty and
    unparseable headers give ``''``. A header of one address (the usual sender
    and delivery header) is recognised in a single pass; only other headers go
    through the full item parse. Each step stands once in the expression, so it
    runs at most once per header.
    """
    single = F.get(F.regexp_extract_all(raw, F.lit(SINGLE_ADDRESS_HEADER), F.lit(1)), F.lit(0))
    listed = F.regexp_extract(address_items(raw), ADDRESS_LIST, 0)
    return F.coalesce(F.lower(single), F.lower(listed), F.lit(""))


def address_hosts(addresses: Column) -> Column:
    """Hosts of comma-joined normalized addresses, comma-joined."""
    return F.regexp_replace(addresses, "(?<![^,])[^,@]++@", "")


def second_level_domains(hosts: Column) -> Column:
    """Second-level domain of each comma-joined host.

    No public-suffix list is used, so ``news.example.co.uk`` gives ``co.uk``;
    a one-label host such as ``localhost`` stays whole.
    """
    return F.regexp_replace(
        hosts,
        _ITEM_START + "(?!" + IPV4_PREFIX + r")[^,]*\.([^.,]+\.[^.,]+)" + _ITEM_END,
        "$1",
    )


def address_columns(raw: Column) -> tuple[Column, Column, Column]:
    """The address, host and second-level domain columns of one header."""
    addr = normalized_addresses(raw)
    host = address_hosts(addr)
    return addr, host, second_level_domains(host)
