"""Synthetic XML export with edge cases and deliberately corrupted records."""

from tests.support.tables import make_line_rows

POSTS = [
    '\ufeff<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '<row Id="1" PostTypeId="1" Tags="&lt;a&gt;" Body=" &lt;p&gt;x &amp;amp; y&#xA;" />',
    "\t<row Body='say \"hi\" > 2 🙂&#x1F642;' Id = '2'\tScore='-007' Title='' ParentId=''/>  ",
    '<row Id="3" CreationDate="2024-02-29T23:59:59.123456" ClosedDate="0001-01-01T00:00:00" />',
    '<row Id="4" id="9" score="x" a:Body="other" Weight="0.5" Blank="" Body="Score=\'1\'" />',
    '<row Id="5"></row>',
    '<row Id="6">text<_Body>child</_Body><row Id="7"/></row >',
    '<row Id="&#56;" Body="null" Title="tab\there" Flag="TRUE" />',
    '<row Id="9223372036854775807" ViewCount="-9223372036854775808" Weight="2" />',
    '<row Id="1" PostTypeId="1" Tags="&lt;a&gt;" Body=" &lt;p&gt;x &amp;amp; y&#xA;" />',
    "",
    '<!-- <row Id="10" /> -->',
    '\ufeff<row Id="10" />',
    '<ROW Id="10" />',
    '<row Id="11" Body="cut off',
    '<row Id="11" Body="this & that" />',
    '<row Id="11" Other="this & that" />',
    '<row Id="11" Body="&nbsp;" />',
    '<row Id="11" Body="&#0;" />',
    '<row Id="11" Body="&#xFFFE;" />',
    '<row Id="11" Body="&#xD83D;&#xDE42;" />',
    '<row Id="11" Body="\x01" />',
    '<row Id="11" Body="a < b" />',
    '<row Id="11" Id="12" />',
    '<row Id="11" X="1" X="1" />',
    '<row Id="11"Score="1" />',
    "<row Id=11 />",
    '<row Id="11">',
    '<row Id="11" /> trailing',
    '<row Id="11" /><row Id="12" />',
    '<row Id="11"></row><row Id="12"></row>',
    '<rows Id="11" />',
    "<row",
    "<row/>",
    '<row id="12" Score="x" />',
    '<row Id="" />',
    '<row Id="x" />',
    '<row Id=" 13" />',
    '<row Id="+13" />',
    '<row Id="٣" />',
    '<row Id="9223372036854775808" />',
    '<row Id="13" ViewCount="1,204" Score="1.0" />',
    '<row Id="13" CreationDate="2023-02-30T00:00:00" Score="x" />',
    '<row Id="13" ClosedDate="2023-01-01T24:00:00" />',
    '<row Id="13" ClosedDate="2023-01-01T00:00:60" />',
    '<row Id="13" ClosedDate="2023-01-01 00:00:00" />',
    '<row Id="13" ClosedDate="2023-01-01T00:00:00Z" />',
    '<row Id="13" ClosedDate="2023-01-01T00:00:00.1234567" />',
    "</posts>",
]
BADGES = [
    '<row Id="1" TagBased="tRuE" />',
    '<row Id="2" TagBased="1" />',
    '<row Id="3" TagBased="" />',
]

LINES = [
    *make_line_rows(POSTS, "a/Posts.xml"),
    *make_line_rows(['<row Id="1" Score="5" />'], "Posts.xml"),
    *make_line_rows(BADGES, "a/Badges.xml"),
    *make_line_rows(["<tags>", "</tags>"], "a/Tags.xml"),
    *make_line_rows(['<row Id="1" />', "<row"], "a/OldPosts.xml"),
]
