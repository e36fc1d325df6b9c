"""Reference implementation for parsing result pages, using an element tree."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement, tostring

from forecourt import rules
from tests.brute_force import group_by, values

TEXT = "_text"


class TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("_page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], TEXT).text = data


def find_by_attribute(
    root: Element, tag: str, attribute: str, substring: str
) -> list[Element]:
    return [
        element
        for element in root.findall(f".//{tag}")
        if substring in element.get(attribute, "").lower()
    ]


def text_of_first(elements: list[Element]) -> str | None:
    return (
        "".join(text.strip() for text in elements[0].itertext()) if elements else None
    )


def cards(pages: list[dict]) -> list[dict]:
    rows = []
    for page in {
        page["page_id"]: page for page in pages if page["http_status"] == 200
    }.values():
        parser = TreeParser()
        parser.feed(re.sub(r"<[^<>]*\Z", "", page["html"] or ""))
        parser.close()
        root = parser.path[0]
        parents = {child: parent for parent in root.iter() for child in parent}
        list_items = [
            div for div in root.iter("div") if "ListItem" in div.get("class", "")
        ]
        elements = (
            root.findall(".//article[@data-testid]")
            or list_items
            or root.findall(".//article")
        )
        for card_no, card in enumerate(elements, start=1):
            fallback_titles = find_by_attribute(
                card, "a", "class", "title"
            ) + find_by_attribute(card, "span", "data-testid", "title")
            titles = card.findall(".//h2") + fallback_titles
            euro_elements = [
                parents[node]
                for node in card.iter(TEXT)
                if re.search(r"[\d\s]€", node.text)
            ]
            prices = (
                find_by_attribute(card, "p", "data-testid", "price")
                + euro_elements
                + find_by_attribute(card, "span", "class", "price")
            )
            href = next(
                (link.get("href") for link in card.findall(".//a[@href]")), None
            )
            fields = {
                "title": text_of_first(titles),
                "price_text": text_of_first(prices),
                "href": href,
            }
            rows.append(page | fields | {"card_no": card_no, "element": card})
    return rows


def parse_digits(text: str | None) -> float | None:
    return values.number("".join(re.findall("[0-9]", text or "")))


def parse_listing(card: dict) -> dict:
    title = card["title"]
    texts = list(card["element"].itertext())
    href = card["href"] or ""
    brand = next(
        (
            rules.BRAND_ALIASES.get(b, b)
            for b in rules.TITLE_BRANDS
            if b in title.upper()
        ),
        "",
    )
    after_brand = (
        re.split(brand, title, maxsplit=1, flags=re.IGNORECASE)[1:] if brand else []
    )
    years = re.findall(
        r"\b(?:19|20)\d\d\b", tostring(card["element"], encoding="unicode")
    )
    normalized_text = "".join(texts).lower().replace("électrique", "electrique")
    return card | {
        "source": "annonces-exemple",
        "nom_complet": title,
        "marque": brand,
        "modele": ("".join(after_brand).split() or [""])[0],
        "version": "",
        "annee": int(years[0]) if years and "1990" <= years[0] <= "2026" else None,
        "carburant": next(
            (fuel for fuel in rules.FUEL_KEYWORDS if fuel.lower() in normalized_text),
            "",
        ),
        "kilometrage_km": parse_digits(
            next((text for text in texts if re.search(r"[\d\s]km", text.lower())), None)
        ),
        "prix_eur": parse_digits(card["price_text"]),
        "url_annonce": (
            href if href[:4] in ("", "http") else "https://annonces.example" + href
        ),
        "scraped_at": card["fetched_at"],
    }


def listings(pages: list[dict]) -> list[dict]:
    return [
        parse_listing(card)
        for card in cards(pages)
        if card["title"] and (parse_digits(card["price_text"]) or 0) >= 500
    ]


def extract_listings(pages: list[dict]) -> list[dict]:
    listings_by_crawl = group_by(listings(pages), lambda row: row["crawl_at"])
    latest_by_day = {
        crawl_at.date(): listings_by_crawl[crawl_at]
        for crawl_at in sorted(listings_by_crawl)
    }
    return [
        row | {"snapshot_date": day, "total_annonces": len(rows)}
        for day, rows in latest_by_day.items()
        for row in rows
    ]
