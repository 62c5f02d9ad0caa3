"""Detect secrets and multi-part credentials.

Some strings are recognizable on their own, such as an access key id or a full assignment to ``password``.
User names, hosts and random-looking strings are not, because they are common in harmless text. These weak
matches are reported only when an interval join finds a complementary credential part nearby in the same
scope. Everything runs as native Spark expressions, and the scan outputs only positions, never secret values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendledger.llm.rows import materialize_with_row_ids
from sendledger.llm.text import evaluate_once, sanitize_text
from sendledger.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of credential part.

    ``pattern`` must end with its only capture group, which captures the part. The captured text must also
    contain a match for ``accept``.
    """

    kind: str
    role: str | None
    pattern: str
    accept: str = ""
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_VALUE_PATTERN = f"({_VALUE_CHAR_PATTERN}+)"
_SECRET_ASSIGNMENT_PATTERN = (
    f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)
_URL_CHAR_PATTERN = r"""[^\s/:@"'<>]"""
_HOST_PATTERN = r"([A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"({_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+)",
        accept=f"^{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})"),
    Detector("hex", SECRET, "([0-9a-f]{24,})"),
    Detector(
        "login",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|uid|(?:client|key|account)_?s?id|account_?name){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]{{3,}})",
        weak=True,
    ),
    Detector(
        "phrase",
        SECRET,
        rf"(?i:pwd|pass(?:phrase)?|key|auth){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        accept=".{6}",
        weak=True,
    ),
    Detector(
        "blob",
        SECRET,
        "([A-Za-z0-9+/_-]{32,}={0,2})",
        accept="^(?=.*[0-9])(?=.*[a-z]).*[A-Z]",
        weak=True,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z]+://){_HOST_PATTERN}",
        weak=True,
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        rf"://({_URL_CHAR_PATTERN}+)(?=:{_URL_CHAR_PATTERN}+@)",
        weak=True,
    ),
    Detector(
        "url_password",
        SECRET,
        rf"://{_URL_CHAR_PATTERN}*:({_URL_CHAR_PATTERN}+)(?=@)",
        weak=True,
    ),
    Detector(
        "url_host",
        ENDPOINT,
        rf"://(?:{_URL_CHAR_PATTERN}*(?::{_URL_CHAR_PATTERN}*)?@)?{_HOST_PATTERN}",
        weak=True,
    ),
)

# A blank line or a config section header ends a scope.
SCOPE_BREAK_DETECTOR = Detector(
    "scope", None, r"(\n)(?=[\x20\t\r]*\n|\[[^\]\n]{1,80}\])"
)


def find_credentials(
    docs: DataFrame, reach: int = 200, detectors: tuple[Detector, ...] = DETECTORS
) -> DataFrame:
    """Return each document's ``findings``, sorted by start and then detector. Null or empty texts have none.

    A finding has a ``kind``, a ``role``, and zero-based ``start`` and exclusive ``end`` offsets in code points.
    It is ``linked`` if a complementary part is in the same scope and at most ``reach`` code points away:
    a secret pairs with an identifier or endpoint, and vice versa. Weak parts are reported only if linked.
    Parts of the same kind never overlap (the leftmost match wins), but parts of different kinds may.
    """
    matches_df = materialize_with_row_ids(
        docs.select(
            "doc_id", _extract_all_matches(sanitize_text(), detectors).alias("matches")
        )
    )
    parts_df = materialize(_locate_matches(matches_df, detectors))
    join_keys = ["row", "start", "detector"]
    findings_df = (
        parts_df.join(
            _find_linked_parts(parts_df, reach)
            .select(*join_keys, F.lit(True).alias("linked"))
            .distinct(),
            join_keys,
            "left",
        )
        .withColumn("linked", F.col("linked").isNotNull())
        .filter(F.col("linked") | ~F.col("weak"))
        .groupBy("row")
        .agg(
            F.collect_list(
                F.struct("start", "detector", "end", "kind", "role", "linked")
            ).alias("findings")
        )
    )
    sorted_findings = F.transform(
        F.sort_array("findings"), lambda finding: finding.dropFields("detector")
    )
    return matches_df.join(findings_df, "row", "left").select(
        "doc_id", F.coalesce(sorted_findings, F.array()).alias("findings")
    )


def _extract_all_matches(text: Column, detectors: tuple[Detector, ...]) -> Column:
    """Extract the matches of all detectors, adding scope breaks only for the few texts that have a match."""

    def extract_matches(text: Column) -> Column:
        parts = F.concat(
            *(
                _extract_detector_matches(text, detector, index)
                for index, detector in enumerate(detectors)
            )
        )
        scope_breaks = _extract_detector_matches(
            text, SCOPE_BREAK_DETECTOR, len(detectors)
        )
        return evaluate_once(
            parts,
            lambda matches: F.when(
                F.size(matches) > 0, F.concat(matches, scope_breaks)
            ),
        )

    return evaluate_once(text, extract_matches)


def _extract_detector_matches(
    text: Column, detector: Detector, detector_index: int
) -> Column:
    """Extract the matches of one detector.

    Spark cannot list match positions, so each match records ``step``, the distance from the end of the
    previous match to its own end.
    """
    segments = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?){detector.pattern}"), 0)

    def build_match_struct(part: Column, segment: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.length(segment).alias("step"),
            F.length(part).alias("length"),
            part.rlike(detector.accept).alias("accepted"),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 1),
        lambda parts: F.when(
            F.size(parts) > 0, F.zip_with(parts, segments, build_match_struct)
        ).otherwise(F.array()),
    )


def _locate_matches(
    matches_df: DataFrame, detectors: tuple[Detector, ...]
) -> DataFrame:
    """Return the accepted parts with their offsets and scopes. Window partitions never span documents."""
    cumulative_window = (
        Window.partitionBy("row", "detector")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_scope_break = F.col("detector") == len(detectors)

    def get_detector_field(field: str) -> Column:
        return F.lit([getattr(detector, field) for detector in detectors])[
            F.col("detector")
        ].alias(field)

    return (
        matches_df.select("row", F.posexplode("matches"))
        .select("row", "pos", "col.*")
        .repartition("row")
        .withColumn("end", F.sum("step").over(cumulative_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope",
            F.count_if(is_scope_break).over(Window.partitionBy("row").orderBy("start")),
        )
        .filter(F.col("accepted") & ~is_scope_break)
        .select(
            "row",
            "scope",
            "start",
            "end",
            "detector",
            *map(get_detector_field, ("kind", "role", "weak")),
        )
    )


def _find_linked_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return the parts that have a complementary part within ``reach``. The result may contain duplicates.

    The interval join is binned into cells of ``reach + 1`` code points, so each part is compared only with
    its neighbours, even in a dump of a million credentials.
    """

    def explode_to_bins(margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(bound / (reach + 1))
            for bound in (F.col("start") - margin, F.col("end") + margin)
        )
        return parts_df.withColumn("cell", F.explode(F.sequence(first_bin, last_bin)))

    gap = F.greatest(
        F.col("other.start") - F.col("part.end"),
        F.col("part.start") - F.col("other.end"),
    )
    is_complementary = (F.col("part.role") == SECRET) != (F.col("other.role") == SECRET)
    same_bin = [
        F.col(f"part.{key}") == F.col(f"other.{key}")
        for key in ("row", "scope", "cell")
    ]
    join_conditions = [*same_bin, is_complementary, gap.between(0, reach)]
    return (
        explode_to_bins(reach)
        .alias("part")
        .join(explode_to_bins(0).alias("other"), join_conditions, "left_semi")
    )
