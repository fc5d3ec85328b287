"""Labelled pages that the block classifier learns from.

Every page is a list of ``(is main text, html)`` fragments in page order. The fragments are
invented; each layout is filled with articles of several shapes. Half the layouts name their
parts, the others are plain containers in which only the blocks around a text tell what it is.
"""

from __future__ import annotations

from itertools import cycle, islice

_LONG = [
    "The council met on Tuesday evening to discuss the repair of the old stone bridge, which has been closed "
    "to traffic since the flood. Engineers expect the work to take most of a year.",
    "Bring the milk to a gentle boil, take it off the heat and stir in the flour with a wooden spoon until "
    "nothing sticks to the sides of the pan any more.",
    "In the first half the visitors had the ball most of the time, but they never came close to the goal, and "
    "the few shots they took went well over the bar.",
    "The new version reads its settings from one file, so that a change no longer needs a restart of the whole "
    "service, and it reports wrong values with the line they stand on.",
]
_MIDDLE = [
    "Residents asked how the buses would run in the meantime, and who would pay for the detour.",
    "Let the dough rest in a warm place for about an hour before you roll it out.",
    "The trainer did not want to speak about the referee after the match.",
]
_SHORT = ["Nobody had an answer.", "Serve it warm.", "It stayed that way.", "Closed until May"]
_TITLES = ["Bridge repair", "How to bake a plain white loaf without a machine", "Late goal"]
_MENU = ["World", "Business and money", "Sport", "About us", "Home", "Contact", "Weather in the valley", "Jobs"]
_NOTES = ["All rights reserved by the town paper.", "© The Valley Post", "Made with care in the old mill",
          "Sign up for our letter and never miss a story"]


def _paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def _links(n: int, shift: int, item: str = "li") -> str:
    return "".join(f'<{item}><a href="/{i}">{name}</a></{item}>'
                   for i, name in enumerate(islice(cycle(_MENU), shift, shift + n)))


def _articles(i: int) -> list[str]:
    """Articles that differ in the order and number of their long and short blocks."""
    long, middle, short = (texts[i % len(texts):] + texts[:i % len(texts)] for texts in (_LONG, _MIDDLE, _SHORT))
    title = f"<h1>{_TITLES[i % len(_TITLES)]}</h1>"
    return [
        title + _paragraphs([long[0], short[0], long[1], middle[0], long[2]]),
        title + _paragraphs([middle[0], long[0], long[1]]) + f"<h2>{short[1]}</h2>" + _paragraphs([long[2], middle[1]]),
        _paragraphs([long[0], long[1], short[0], middle[2], long[3]]),
        title + _paragraphs([long[0], short[0], short[1], long[1], short[2], middle[0], short[3], long[2]]),
        title + _paragraphs([long[0]]) + f"<ul><li>{middle[0]}</li><li>{middle[1]}</li></ul>" + _paragraphs([long[1]]),
    ]


def _named(i: int, article: str) -> list[list[tuple[bool, str]]]:
    """Pages whose containers say what they hold."""
    menu, long, middle, note = _links(3 + i % 4, i), _LONG[i % 4], _MIDDLE[i % 3], _NOTES[i % 4]
    # short and linked blocks, which are main text wherever they stand in an article
    listed = (f'<h2>Links</h2><ul>{_links(3, i)}</ul><p>Yes.</p><p>{_SHORT[i % 4]}</p><p>No.</p><h3>More</h3>'
              f'<p><a href="/report">The full report</a></p><p>{_SHORT[(i + 1) % 4]}</p><ul>{_links(2, i)}</ul>')
    return [
        [(False, f"<title>Post</title><nav>{menu}</nav><div class='ad'>{middle}</div>"),
         (True, f"<article>{article}{listed}</article>"), (False, f"<footer>{note}</footer>")],
        [(False, f"<ul>{menu}</ul><div>{note}</div>"), (True, f"<article>{listed}</article>"), (False, f"<div>{note}</div><ul>{menu}</ul>")],
        [(True, f"<article>{article}"), (False, f"<div class='promo'>{note}</div><aside><p>{long}</p><p>{middle}</p></aside>"),
         (True, f"{listed}</article>")],
        [(False, f"<div class='cookie-notice'><p>{long}</p></div><header><a href='/'>Home</a><p>{note}</p></header>"),
         (True, f"<main>{listed}{article}</main>"),
         (False, f"<aside><p>{middle}</p>{menu}</aside><div id='comments'>{_paragraphs([middle, long, 'Thanks.', long])}</div>")],
        [(False, f"<div class='menu'>{menu}</div><div class='sidebar'>{_paragraphs([long, middle, long])}</div>"),
         (True, f"<div>{article}</div>"), (False, f"<form><p>{long}</p></form><div class='footer'>{note}</div>")],
    ]


def _plain(i: int, article: str) -> list[list[tuple[bool, str]]]:
    """Pages of nothing but plain containers."""
    menu, few, note, other = _links(3 + i % 5, i, "div"), _links(2, i + 3, "span"), _NOTES[i % 4], _NOTES[(i + 1) % 4]
    return [
        [(False, f"<div>{menu}</div>"), (True, f"<div>{article}</div>"),
         (False, f"<div><p>{note}</p><p>{few}</p></div>")],
        [(False, f"<div><p>{other}</p>{menu}</div>"), (True, f"<div>{article}</div>"),
         (False, f"<div>{menu}</div><div>{note}</div>")],
        [(False, f"<div>{few}</div>"), (True, f"<div>{article}</div>"),
         (False, f"<div><p>{note}</p><p>{other}</p>{menu}</div>")],
        [(True, f"<div>{article}</div>"), (False, f"<div>{few}</div><div>{note}</div>")],
    ]


def labelled_pages() -> list[list[tuple[bool, str]]]:
    """All layouts, filled with every article shape in turn."""
    return [page for i in range(12) for article in _articles(i)
            for page in (*_named(i, article), *_plain(i, article))]
