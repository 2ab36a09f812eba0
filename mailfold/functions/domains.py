"""Domain and brand-name expressions.

Senders, store catalogue entries, signup lists and bot logs spell the same
store differently (``WWW.Acme.com/``, ``https://acme.com``, ``mail.acme.com``).
These expressions turn them into comparable keys and display names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules
from .text import col, strip, title_case


def after_first_at(address) -> Column:
    """Text after the first ``@`` (case kept); NULL without one."""
    a = col(address)
    return F.when(F.instr(a, "@") > 0, F.substring(a, F.instr(a, "@") + 1, 1 << 30))


def sender_domain(address) -> Column:
    """The domain of an address: lower-cased text after its first ``@``, NULL without one."""
    return F.lower(after_first_at(address))


def domain_key(c) -> Column:
    """Comparison key: lower, trimmed, without scheme, leading ``www.`` and one trailing ``/``."""
    s = F.lower(strip(col(c)))
    s = F.regexp_replace(s, r"^https?://", "")
    s = F.regexp_replace(s, r"^www\.", "")
    return F.regexp_replace(s, r"/$", "")


def domain_compare(c) -> Column:
    """As ``domain_key`` but dropping every trailing ``/``."""
    s = F.lower(strip(col(c)))
    s = F.regexp_replace(s, r"^https?://", "")
    s = F.regexp_replace(s, r"^www\.", "")
    return F.regexp_replace(s, r"/+$", "")


def domain_suffixes(host: Column) -> Column:
    """A host and each of its parent domains, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def domain_site(c) -> Column:
    """Site URL: the compare key without its path, prefixed ``https://``."""
    return F.concat(F.lit("https://"), F.regexp_replace(domain_compare(c), r"/.*$", ""))


def domain_url(c) -> Column:
    """Link URL: ``https://`` added unless the text starts with ``http``, then a leading ``www.`` removed.

    Schemes and ``www.`` are recognised in any case and otherwise left as written.
    """
    s = strip(col(c))
    s = F.when(F.lower(s).startswith("http"), s).otherwise(F.concat(F.lit("https://"), s))
    return F.regexp_replace(s, r"^(?i)(https?://)www\.", "$1")


def without_scheme(c) -> Column:
    return F.regexp_replace(col(c), r"^https?://", "")


def log_domain(c) -> Column:
    """Bot-log domain: lower-cased, scheme, ``www.`` and trailing ``/`` removed; NULL when empty."""
    s = F.lower(strip(col(c)))
    s = F.regexp_replace(s, r"^https?://", "")
    s = F.regexp_replace(s, r"^www\.", "")
    s = F.regexp_replace(s, r"/+$", "")
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def domain_brand(domain) -> Column:
    """Brand from a domain, as signup tracking names it.

    Lower-case; drop one leading www/mail/email/newsletter label and one
    trailing com/org/net/io/co.uk/gov; if a dot remains take the second-last
    label; ``-`` and ``_`` become spaces; title case; NULL unless longer than
    two characters.  ``mail.acme.com`` gives Acme, ``shop.acme.com`` gives Shop.
    """
    prefixes = "|".join(p.replace(".", r"\.") for p in rules.BRAND_PREFIX_LABELS)
    suffixes = "|".join(s.replace(".", r"\.") for s in rules.BRAND_SUFFIXES)
    d = F.lower(col(domain))
    d = F.regexp_replace(d, rf"^({prefixes})\.", "")
    d = F.regexp_replace(d, rf"\.({suffixes})$", "")
    labels = F.split(d, r"\.")
    main = F.when(F.instr(d, ".") > 0, F.element_at(labels, -2)).otherwise(d)
    brand = F.translate(main, "-_", "  ")
    return F.when(F.length(brand) > 2, title_case(brand))


def display_brand(domain) -> Column:
    """Display brand of a sender domain, as the mail export names it.

    Every ``www.`` goes; the text before the first dot is taken; one leading
    mail/email/newsletter/noreply/no-reply is dropped; empty gives NULL;
    ``-`` is trimmed from both ends and the rest title-cased.
    ``us.acme.com`` gives Us, ``mail.acme.com`` NULL, ``mailroom.com`` Room.
    """
    d = F.replace(col(domain), F.lit("www."), F.lit(""))
    first = F.substring_index(d, ".", 1)
    prefixes = "|".join(p.replace("-", r"\-") for p in rules.DISPLAY_BRAND_PREFIXES)
    first = F.regexp_replace(first, rf"^({prefixes})", "")
    trimmed = F.regexp_replace(first, r"^-+|-+$", "")
    return F.when(col(domain).isNull(), None).when(first == "", None).otherwise(title_case(trimmed))
