"""Workbooks are checked as whole documents and edited without touching the rest of their text."""

import pytest

from marketlens.operators import documents
from marketlens.operators.xml_text import roll_document, well_formed

# A made-up workbook for these tests.
SOURCE = """<?xml version='1.0' encoding='utf-8' ?>
<!-- made by hand -->
<workbook xmlns:user='http://example.org/user'>
  <worksheets><worksheet name='é'><table>
    <view><filter class='categorical' user:mark='1 > 0'>
      <groupfilter function='union' user:op='manual'>
        <groupfilter function='member' level='[none:country:nk]' member='&quot;Oman&quot;' />
        <groupfilter function='member' level='[none:month:nk]' member='&quot;2024-01&quot;' />
        <!-- kept -->
        <groupfilter function='member' level='[none:month:nk]' member='&quot;2024-02&quot;' />
      </groupfilter></filter></view>
    <style><style-rule element='axis'><encoding attr='space' major-origin='#2024-01-01#' scope='cols' /></style-rule></style>
  </table></worksheet></worksheets>
</workbook>
"""
FILTER = {"ws_pos": 0, "filter_pos": 0}
AXIS = {"ws_pos": 0, "rule_pos": 0}


def test_only_changed_members_and_origins_differ():
    members = ['"Oman"', '"2024-02"', '"2024-03"']
    rolled = roll_document(SOURCE, [FILTER | {"new_members": members}], [AXIS | {"new_origin": "#2025-01-01#"}])
    before, after = SOURCE.splitlines(), rolled.splitlines()
    assert [line for line in before if line not in after] == [before[7], before[11]]
    assert [line.strip() for line in after if line not in before] == [
        """<groupfilter function="member" level="[none:month:nk]" member='"2024-03"' />""",
        """<style><style-rule element='axis'><encoding attr='space' major-origin="#2025-01-01#" scope='cols' /></style-rule></style>""",
    ]


def test_no_change_keeps_every_byte():
    assert roll_document(SOURCE, None, None) == SOURCE


def test_missing_origin_is_added():
    source = SOURCE.replace(" major-origin='#2024-01-01#'", "")
    rolled = roll_document(source, None, [AXIS | {"new_origin": "#2025-01-01#"}])
    assert """<encoding major-origin="#2025-01-01#" attr='space' scope='cols' />""" in rolled


@pytest.mark.parametrize(
    ("after_root", "expected"), [("", True), ("<!-- end -->\n", True), ("text", False), ("<workbook/>", False), ("</workbook>", False)]
)
def test_what_may_follow_the_root(after_root, expected):
    assert well_formed(SOURCE + after_root) is expected


def test_parsed_workbooks_know_what_follows_the_root(spark):
    rows = [(1, SOURCE), (2, SOURCE + "text"), (3, SOURCE + "<workbook/>"), (4, SOURCE[:300]), (5, None), (6, "")]
    parsed = documents.parse_workbooks(spark.createDataFrame(rows, "workbook_id long, xml string"))
    assert [row.workbook_id for row in parsed.where("well_formed").collect()] == [1]
