"""Tests for parsing robots.txt and sitemap files. All sites are fictional."""

from datetime import date

import pytest

from airtime.plans.web.crawl import parse_robots_rules, parse_sitemap_urls
from tests.build import make_df
from tests.compare import values

pytestmark = pytest.mark.usefixtures("spark")


def test_parses_robots_rules():
    body = "# a: b\r\nUser-Agent :\t*\rAllow:\n\n: x\nstray\nSitemap: https://a.example/s.xml#top"
    assert values(
        parse_robots_rules(
            make_df("site int, body string", (1, body), (2, None), (3, ""))
        )
    ) == [
        (1, 2, "user-agent", "*"),
        (1, 3, "allow", ""),
        (1, 7, "sitemap", "https://a.example/s.xml"),
    ]


def test_parses_sitemaps_and_sitemap_indexes():
    urlset = """<?xml version="1.0" encoding="UTF-8"?>
        <urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">
          <!-- <url><loc>https://a.example/hidden</loc></url> -->
          <url>
            <lastmod>2024-03-01T23:30:00-05:00</lastmod>
            <loc> https://a.example/?a=1&amp;b=&lt;2&gt;&amp;amp; </loc>
            <priority>0.5</priority>
          </url>
          <url><loc><![CDATA[https://a.example/?c&d]]></loc><lastmod>soon</lastmod></url>
        </urlset>"""
    sitemap_index = (
        '<s:sitemapindex xmlns:s="urn:example"><s:sitemap><s:loc>https://b.example/1.xml</s:loc>'
        "</s:sitemap></s:sitemapindex>"
    )
    files_df = make_df(
        "site int, body string",
        (1, urlset),
        (2, sitemap_index),
        (3, "not found"),
        (4, None),
    )
    assert values(parse_sitemap_urls(files_df)) == [
        (1, "url", "https://a.example/?a=1&b=<2>&amp;", date(2024, 3, 1)),
        (1, "url", "https://a.example/?c&d", None),
        (2, "sitemap", "https://b.example/1.xml", None),
    ]
