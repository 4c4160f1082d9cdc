"""Labelled example pages for the main-text model.

Pages are composed from the layouts that web sites commonly use: regions such
as menus, notices and comments, marked up by their own elements or by telling
class names, around and inside an article.  Every block comes with its label.
The words are drawn at random, so that a model can learn from structure,
length and punctuation only.
"""

from __future__ import annotations

from random import Random

# Region: its elements, and words of its class names or ids.
MENU = ("nav div ul".split(), "nav menu navigation navbar breadcrumb links tabs toc".split())
HEADER = ("header div".split(), "header masthead topbar branding logo".split())
FOOTER = ("footer div".split(), "footer copyright legal imprint bottom colophon".split())
SIDEBAR = ("aside div section".split(), "sidebar aside widget related recommended popular trending secondary".split())
NOTICE = ("div section aside".split(), "cookie notice consent banner alert gdpr privacy message popup modal warning".split())
ADVERT = ("div aside section ins".split(), "ad ads advert advertisement sponsored promo sponsor promotion adsense".split())
FORM = ("form div".split(), "form search login newsletter subscribe signup contact".split())
COMMENTS = ("section div ol ul".split(), "comments comment replies responses discussion disqus respond feedback".split())
SHARE = ("div ul".split(), "share social sharing tags meta buttons".split())
ARTICLE = ("article main div section".split(), "article content post entry story main body text".split())


class Writer:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.html: list[str] = []
        self.labels: list[bool] = []

    def words(self, least: int, most: int, stops: float = 0.12) -> str:
        count = int(least * (most / least) ** self.random.random())
        words = ["".join(self.random.choices("etaoinshrdlu", k=self.random.randint(1, 9))) for _ in range(count)]
        return " ".join(w + self.random.choice(".,") if self.random.random() < stops else w for w in words).capitalize()

    def block(self, tag: str, text: str, main: bool) -> None:
        if self.random.random() < 0.1:
            text = f"<b>{text}</b>" if self.random.random() < 0.5 else f"<b>{text}<br>"
        self.html.append(f"<{tag}>{text}</{tag}>" if tag else text)
        self.labels.append(main)

    def start(self, region: tuple[list[str], list[str]]) -> str:
        """Open a region; a bare div gets a telling name, other elements may have one."""
        tag = self.random.choice(region[0][:1] * 2 + region[0])
        name = self.random.choice(region[1])
        if self.random.random() < 0.3:
            name += self.random.choice("-_ ") + self.random.choice("box wrap list inner main-nav top area item 1".split())
        named = tag in ("div", "section", "ul", "ol") or self.random.random() < 0.4
        self.html.append(f'<{tag} {self.random.choice(["class", "class", "id"])}="{name}">' if named else f"<{tag}>")
        return tag

    def region(self, region: tuple[list[str], list[str]]) -> None:
        """A region without main text: links, short lines, paragraphs or a form's fields."""
        tag = self.start(region)
        for _ in range(self.random.randint(1, 4)):
            kind = self.random.random()
            if tag in ("ul", "ol") or region is MENU or kind < 0.25:
                inner = tag if tag in ("ul", "ol") else "ul"
                if inner != tag:
                    self.html.append("<ul>")
                for _ in range(self.random.randint(1, 7)):
                    text = self.words(1, 60 if region is COMMENTS else 4)
                    self.block("li", text if region is COMMENTS else f'<a href="/x">{text}</a>', False)
                if inner != tag:
                    self.html.append("</ul>")
            elif kind < 0.55:
                self.block(self.random.choice(["p", "div", "span", "h2", "h3", "h4"]) if region is not FORM else "label", self.words(1, 12), False)
                self.html.append("<hr>")
            elif region is COMMENTS and kind < 0.75:
                self.html.append('<article class="comment">')
                self.block("p", self.words(3, 80), False)
                self.html.append("</article>")
            else:
                self.block(self.random.choice(["p", ""]), self.words(2, 80), False)
                self.html.append("<hr>")
        self.html.append(f"</{tag}>")

    def article(self) -> None:
        outer = self.random.random() < 0.3 and self.start((["main", "div"], ["main", "page", "content", "wrapper", "container"]))
        tag = self.start(ARTICLE)
        if self.random.random() < 0.9:
            within = self.random.random() < 0.2
            self.html.append("<header>" * within)
            self.block(self.random.choice(["h1", "h1", "h1", "h2"]), self.words(1, 14), True)
            self.html.append("</header>" * within)
        for _ in range(self.random.randint(1, 12)):
            kind = self.random.random()
            if kind < 0.72:
                self.block("p", self.words(1, 150), True)
            elif kind < 0.78:
                self.block(self.random.choice(["h2", "h3", "h4"]), self.words(1, 9), True)
            elif kind < 0.84:
                self.block(self.random.choice(["blockquote", "pre", "figcaption"]), self.words(2, 50), True)
            elif kind < 0.9:
                self.html.append("<ul>")
                for _ in range(self.random.randint(1, 6)):
                    self.block("li", self.words(1, 25), True)
                self.html.append("</ul>")
            elif kind < 0.93:
                self.html.append("<table>")
                for _ in range(self.random.randint(1, 6)):
                    self.html.append("<tr>")
                    self.block("td", self.words(1, 5), True)
                    self.html.append("</tr>")
                self.html.append("</table>")
            else:
                self.region(self.random.choice([ADVERT, ADVERT, FORM, SHARE, SIDEBAR, NOTICE, MENU]))
        for region in (SHARE, COMMENTS):
            if self.random.random() < 0.15:
                self.region(region)
        self.html.append(f"</{tag}>")
        if outer:
            self.html.append(f"</{outer}>")


def labelled_pages(count: int, seed: int = 0) -> list[tuple[str, list[bool]]]:
    """``count`` pages, each with a label per text block: does it belong to the main text?"""
    pages = []
    for number in range(count):
        page = Writer(seed * 1_000_003 + number)
        chance = lambda share: page.random.random() < share
        for region, share in ((NOTICE, 0.3), (HEADER, 0.5), (MENU, 0.8), (FORM, 0.25), (ADVERT, 0.4), (SIDEBAR, 0.3)):
            if chance(share):
                page.region(region)
        page.article()
        for region, share in ((SHARE, 0.2), (COMMENTS, 0.5), (FORM, 0.2), (SIDEBAR, 0.4), (ADVERT, 0.3), (FOOTER, 0.9), (NOTICE, 0.15)):
            if chance(share):
                page.region(region)
        pages.append(("<html><head><title>x</title></head><body>" + "".join(page.html) + "</body></html>", page.labels))
    return pages
