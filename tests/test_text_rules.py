"""Name profiles, cleaning, alias splitting, name keys and acronyms on hand-made names."""

from pyspark.sql import functions as F

from lobbylens.functions.names import acronym_variants, name_key, split_aliases
from lobbylens.functions.text import clean_text, graph_profile, learned_profile


def one(spark, col_fn, value):
    return spark.createDataFrame([(value,)], "s string").select(col_fn(F.col("s")).alias("r")).first()["r"]


def test_graph_profile_drops_non_ascii_and_quotes(spark):
    assert one(spark, graph_profile, '  "Café  Group\'s"  ') == "Caf Group's"
    assert one(spark, graph_profile, "A\nB") == "A B"
    assert one(spark, graph_profile, "legi\\x company") == "legi-x company"
    assert one(spark, graph_profile, None) is None


def test_quotes_before_a_line_end_are_inside_the_name(spark):
    assert one(spark, graph_profile, "Growers'\r\"") == "Growers'"


def test_learned_profile_marks_non_ascii_and_lowers(spark):
    assert one(spark, learned_profile, " Café GROUP ") == "caf? group"


def test_clean_text_deletes_nbsp_and_zero_width(spark):
    assert one(spark, clean_text, " Maple Housing​ &nbsp;Inc&#160; ") == "MapleHousing Inc"


def test_split_aliases(spark):
    assert one(spark, split_aliases, "Acme Corp fka Old Acme dba Acme") == ["acme corp", "old acme dba acme"]
    assert one(spark, split_aliases, "Acme d/b/a Beta") == ["acme", "beta"]
    assert one(spark, split_aliases, "DBA International") == ["dba international"]
    assert one(spark, split_aliases, "Formerlyco Inc") == ["formerlyco inc"]


def test_name_key_removes_legal_forms_and_intermediaries(spark):
    assert one(spark, name_key, "acme widgets, inc.") == "acme widgets"
    assert one(spark, name_key, "big firm llc on behalf of small client co") == "small client"
    assert one(spark, name_key, "(acme holdings)") == "acme holdings"
    assert one(spark, name_key, "a & b") == "a and b"


def test_acronyms(spark):
    assert one(spark, acronym_variants, "national wind coalition (nwc)") == ["national wind coalition", "nwc"]
    assert one(spark, acronym_variants, "bank of america (ba)") == ["bank of america", "ba"]
    assert one(spark, acronym_variants, "acme (xyz)") == ["acme (xyz)"]
