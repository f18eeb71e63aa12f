"""URL blocklist and allowlist filtering using only built-in Spark functions.

Each URL is expanded into the canonical lookup keys a rule could match. A size-bounded blocked Bloom
filter discards nearly all of these keys before the shuffle. Only the remaining candidates reach
the exact hash join with the rules, so the rule list can be arbitrarily large.
"""

import math
import operator
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from rentmill.operators.bounded import collect_bounded
from rentmill.operators.joins import attach
from rentmill.workspace import snapshot_with_metrics

VERDICTS = ("allow", "block")

# Each Bloom filter block has four 64-bit words, and a key sets one bit in each word of its block.
BLOCK_WORDS = 4
RULES_PER_BLOCK = 16
# Cap the broadcast bitset at 32 MiB. Beyond 16 million rules, only the false positive rate grows.
MAX_BLOCKS = 1 << 20
MAX_RULE_SHAPES = 100_000


def extract_url_host(url: Column, bare: bool = False) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. If ``bare`` is set, strip the user info, port and trailing dot.
    """
    host = _lowercase_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))
    return regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "") if bare else host


def extract_url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bare_hosts: bool = False,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Match each ``url`` against the rules, adding ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence, with
    ties broken by the longer host. A rule listed with both verdicts resolves to ``block``. A null
    rule path is treated as empty, rules without a host are ignored, and an unknown verdict raises
    an error.

    Unmatched URLs get a null rule and the ``default`` verdict. This includes URLs that are null or
    lack ``://``, whose host and path are empty. Duplicate rows are preserved. Input columns pass
    through, except that any named like the four added columns are overwritten.
    """
    normalized_rules, metrics = snapshot_with_metrics(
        _normalize_rules(rules), rules=count("*")
    )
    shapes = normalized_rules.select("labels", "path_length").distinct()
    shapes = collect_bounded(
        shapes, MAX_RULE_SHAPES, "combinations of host and path lengths"
    )
    label_counts = sorted({shape.labels for shape in shapes}) or [1]
    path_lengths = sorted({shape.path_length for shape in shapes}) or [0]

    url = col("url")
    parsed_urls = pages.select(
        struct("*").alias("page"),
        extract_url_host(url, bare_hosts).alias("host"),
        extract_url_path(url).alias("path"),
    ).withColumns(
        # URLs sharing these join keys match the same rules, so each pair is evaluated once.
        {
            "site": substring_index("host", ".", -label_counts[-1]),
            "section": substring("path", 1, path_lengths[-1]),
        }
    )
    lookup_keys = _generate_lookup_keys(parsed_urls, label_counts, path_lengths)
    blocks = min(max_blocks, max(1, math.ceil(metrics["rules"] / RULES_PER_BLOCK)))
    candidates = _apply_bloom_filter(lookup_keys, normalized_rules, blocks).distinct()
    precedence = struct(length("rule"), "labels", "rule", "verdict")
    best_matches = (
        candidates.join(normalized_rules.hint("shuffle_hash"), "rule")
        .groupBy("site", "section")
        .agg(F.max(precedence).alias("winner"))
    )

    added_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
        "verdict": coalesce("winner.verdict", lit(default)),
    }
    passthrough_cols = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    joined = attach(parsed_urls, best_matches, ["site", "section"], "left")
    return joined.select(
        *(value.alias(name) for name, value in (passthrough_cols | added_cols).items())
    )


def _lowercase_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lowercase_ascii(col("host"))
    verdict = col("verdict")
    path = regexp_replace(coalesce("path", lit("")), r"\A(?=[^/])", "/")
    verdict_error = raise_error(
        format_string("The rule for %s has the verdict %s.", host, verdict)
    )
    return (
        rules.where(host != "")
        .groupBy(
            concat(host, path).alias("rule"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(
            F.max(
                when(verdict.isin(*VERDICTS), verdict).otherwise(verdict_error)
            ).alias("verdict")
        )
    )


def _generate_lookup_keys(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Combine each host suffix with each path prefix, using only lengths present in the rules."""
    return (
        urls.select("site", "section", explode(lit(label_counts)).alias("labels"))
        .where(col("labels") <= size(split("site", r"\.")))
        .withColumn("path_length", explode(lit(path_lengths)))
        .where(col("path_length") <= length("section"))
        .selectExpr(
            "site",
            "section",
            "substring_index(site, '.', -labels) || left(section, path_length) AS rule",
        )
    )


def _apply_bloom_filter(
    lookup_keys: DataFrame, normalized_rules: DataFrame, blocks: int
) -> DataFrame:
    """Return the ``lookup_keys`` that pass a Bloom filter of the rules, sized by ``blocks``."""
    rule_hash = xxhash64("rule")
    block_index = pmod(shiftrightunsigned(rule_hash, 6 * BLOCK_WORDS), lit(blocks))
    one = lit(1).cast("bigint")
    bit_masks = {
        f"word_{word}": call_function(
            "shiftleft", one, shiftright(rule_hash, 6 * word).bitwiseAND(63).cast("int")
        )
        for word in range(BLOCK_WORDS)
    }
    bloom_filter = normalized_rules.groupBy(block_index.alias("block")).agg(
        *(bit_or(mask).alias(word) for word, mask in bit_masks.items())
    )
    all_bits_set = reduce(
        operator.and_, (col(w).bitwiseAND(mask) != 0 for w, mask in bit_masks.items())
    )
    probed = lookup_keys.withColumn("block", block_index).join(
        broadcast(bloom_filter), "block"
    )
    return probed.where(all_bits_set).select(*lookup_keys.columns)
