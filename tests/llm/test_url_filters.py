"""Web-address rules against trying every rule on every address; the addresses are made up."""

import random

from quayside.llm.url_filters import PATTERN_RULES, SITE_RULES, UrlRule, judge_urls

ODD = [None, "", "no scheme", "http://", "http://NET/", "http://a.net", "http://a.net/", "http://net.org/x", "https://EXAMPLE.com/de/x?y=http://b.net/",
       "https://sub.example.net/en/1#a/b", "https://sub.example.net/EN/1", "https://xexample.com/de/", "ftp://éxample.net/\n/login", "http://a.com?x/de/",
       "http://shop.example.com/cart", "http://shop.example.com/cartoon", "http://shop.example.com/en/CASINO-win", "http://a.com/x.jpg", "http://a.com/x.jpg2",
       "http://casino-win.example.com/research/casino", "http://a.com/poſt/Key"]


def plain(url, sites):
    """Host, path and deciding site rule of an address, by string comparison."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule in sites:
        name, slash, folder = rule.name.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + folder):
            fits.append(rule)
    return host, path, max(fits, key=lambda r: len(r.name), default=None)


def addresses():
    rng = random.Random(3)
    words = ["net", "org", "com", "example", "en", "de", "fr", "casino", "login", "ads", "cart", "adult", "research", "x.jpg", "print", "search", "Poker"]
    return ODD + ["http://" + ".".join(rng.choices(words, k=rng.randint(1, 3))) + "/" + rng.choice("/-._?").join(rng.choices(words, k=rng.randint(0, 4)))
                  + rng.choice(["", "/", "?share=1", "#top"]) for _ in range(600)]


def test_verdicts_match_trying_all_rules(spark):
    urls = addresses()
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string").repartition(3)
    rules = [(r, r.regex()) for r in PATTERN_RULES]
    for r in judge_urls(df, SITE_RULES + PATTERN_RULES).collect():
        url = urls[r["page_id"]]
        host, path, site = plain(url, SITE_RULES)
        assert (r["host"], r["path"], r["rule"]) == (host, path, site and site.name), url
        if site:
            assert r["verdict"] == ("allow" if site.allow else "block") and r["pattern"] is None
            continue
        whole = host + (url.split("://", 1)[1][len(host):] if host else "")
        fits = [rule for rule, regex in rules if whole and regex.search(whole.encode())]
        best = max(fits, key=UrlRule.rank, default=None)
        assert (r["pattern"], r["verdict"]) == (best and best.name, "block" if best and not best.allow else "allow"), url
    assert judge_urls(df.limit(0), SITE_RULES).count() == 0


def test_words_of_a_pattern_stand_whole():
    assert UrlRule("r", "||example.net/en/").words() == {"example", "net", "en"}
    assert UrlRule("r", "/banner*.gif|").words() == {"gif"}
    assert UrlRule("r", "casino").words() == set()
