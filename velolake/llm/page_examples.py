"""Outlines of web pages whose text blocks are labelled, to train the block classifier.

``{+40}`` stands for an article block of 40 words, ``{-5}`` for five words of anything else. The pages
are made up; they show common layouts, with and without telling tag names.
"""

LABELLED_PAGES = [
    # a blog with semantic tags, an advert before the article and very short paragraphs
    "<nav><ul><li><a>{-1}</a></li><li><a>{-2}</a></li><li><a>{-1}</a></li></ul></nav><div class='ad'>{-12}</div>"
    "<article><h1>{+9}</h1><p>{+60}</p><p>{+1}</p><p>{+22}</p><p>{+140}</p><p>{+3}</p></article><footer>{-14}</footer>",
    "<header><a>{-2}</a></header><nav><a>{-6}</a></nav><main><h1>{+4}</h1><p>{+12}</p><ul><li>{+6}</li><li>{+3}</li></ul>"
    "<p>{+80}</p></main><aside><h3>{-2}</h3><p>{-30}</p><a>{-5}</a></aside><footer><p>{-25}</p></footer>",
    # reader comments as long as the article, a cookie notice and a newsletter form
    "<div class='cookie-notice'>{-45}</div><article><h1>{+6}</h1><p>{+35}</p><p>{+50}</p><div class='share'><a>{-1}</a></div>"
    "<p>{+18}</p></article><section id='comments'><h2>{-2}</h2><p>{-40}</p><p>{-65}</p><p>{-4}</p></section>"
    "<form><label>{-8}</label></form><footer>{-9}</footer>",
    "<article><p>{+2}</p></article><footer>{-20}</footer>",
    "<article><h1>{+3}</h1></article><div class='related'><a>{-7}</a><p>{-15}</p></div>",
    # a story told in very short paragraphs
    "<nav><a>{-2}</a></nav><article><h1>{+8}</h1><p>{+8}</p><p>{+1}</p><p>{+5}</p><p>{+2}</p><p>{+11}</p><p>{+2}</p><p>{+1}</p>"
    "<p>{+7}</p><p>{+1}</p></article><footer>{-11}</footer>",
    # an article with links in its text and a list of links that belongs to it
    "<nav><a>{-4}</a></nav><article><h2>{+5}</h2><p>{+30}<a>word word word</a></p><ul><li><a>{+4}</a></li><li><a>{+6}</a></li></ul>"
    "<p>{+44}</p></article><div class='banner'>{-10}</div>",
    # unnamed lines before and after a marked article
    "<div>{-7}</div><article><h1>{+6}</h1><p>{+40}</p><p>{+30}</p><p>{+4}</p><p>{+52}</p></article><p>{-9}</p><div>{-3}</div>",
    # no telling names at all: only lengths and links are left
    "<div><a>{-1}</a></div><div><a>{-1}</a></div><div><a>{-2}</a></div><div>{+8}</div><div>{+75}</div><div>{+52}</div>"
    "<div>{+12}</div><div>{+90}</div><div><a>{-3}</a></div><div><a>{-5}</a></div><div>{-6}</div>",
    "<table><tr><td><a>{-2}</a></td><td><a>{-1}</a></td></tr></table><div>{+40}</div><div>{+33}</div><div>{+15}</div>"
    "<div>{+48}</div><div><a>{-2}</a></div><div>{-4}</div><div><a>{-1}</a></div>",
    "<div>{-3}</div><div><a>{-2}</a></div><p>{+28}</p><p>{+64}</p><p>{+37}</p><div><a>{-4}</a></div><div>{-5}</div><div><a>{-2}</a></div>",
    "<div><a>{-35}</a></div><div><a>{-50}</a></div><div>{+42}</div><div>{+70}</div><div>{+31}</div><div><a>{-40}</a></div>",
    "<div><a>{-2}</a></div><div><a>{-1}</a></div><div>{+55}</div><div>{+9}</div><div>{+66}</div><div><a>{-2}</a></div>",
    "<div><a>{-1}</a></div><div>{+14}</div><div>{+80}</div><div><a>{-12}</a></div><div>{+71}</div><div><a>{-1}</a></div>",
    # everything but an article
    "<nav><a>{-3}</a></nav><div class='menu'>{-18}</div><form>{-22}</form><div class='popup'>{-50}</div><footer>{-60}</footer>",
]
