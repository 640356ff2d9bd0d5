"""Full HTML pages modelled on common site types. All markup and text is synthetic.

Each page combines a template (the site's boilerplate) with a body (one style of article markup).
"""

import re

TITLE = "Flood reaches the lower meadows"
A = "The river rose overnight, and by morning the lower meadows lay under a foot of brown water from bank to bank."
B = "Farmers had moved their animals in good time. Nothing was lost but a few bales of hay and the old footbridge."
C = "The council will meet on Monday to decide whether the dyke, last raised in 1998, should be raised again."
PARAGRAPH_D = "Until then the towpath stays closed, and walkers are asked to take the upper road past the church instead."
COMMENT_TEXT = "I have lived by this river for forty years and nobody ever listened when we said that this would happen."
PROMO_TEXT = "Everything that you need to know about the coming week, sent to you early on every Monday morning."
NAV_LINKS = "<ul><li><a href=/a>Home</a></li><li><a href=/b>World news</a></li><li><a href=/c>Sport</a></li></ul>"

BODIES = {
    "paragraphs": f"<p>{A}</p><p>{B}</p><p>{C}</p><p>{PARAGRAPH_D}</p>",
    "one paragraph": f"<p>{A} {B}</p>",
    "closing list": f"<p>{A}</p><h2>What to bring</h2><ul>"
    + "".join(f"<li>{count} sandbags</li>" for count in range(2, 14))
    + "</ul>",
    "long table": f"<p>{A}</p><div class=table-responsive><table><thead><tr><th>Gauge</th><th>Level</th></tr></thead>"
    + "<tbody>"
    + "".join(
        f"<tr><td>Bridge {number}</td><td>4.{number} m</td></tr>" for number in range(8)
    )
    + f"</tbody></table></div><p>{B}</p>",
    "code": f"<p>{A}</p><div class=highlight-python><div class=highlight><pre><span class=k>print</span>"
    f"<span class=p>(level)</span></pre></div></div><p>{B}</p><pre><code>gauge --all</code></pre><p>{C}</p>",
    "many links": f"<p>The <a href=/r>river Wend</a> rose past the <a href=/m>old mill at Harlow</a> and into the "
    f"<a href=/l>lower meadows</a> on Sunday.<sup><a href=#1>[1]</a></sup></p><p>{B}</p><p>The <a href=/c>county "
    "council</a> and the <a href=/w>water board</a> will meet in <a href=/t>the town hall</a>.</p>",
    "nested sections": f"<section><h2>Causes</h2><p>{A}</p><section><h3>Rain</h3><p>{B}</p></section>"
    f"<section><h3>Snow</h3><p>{C}</p></section></section><section><h2>Outlook</h2><p>{PARAGRAPH_D}</p></section>",
    "wrapped paragraphs": "".join(
        f"<div class='block text-block'><div class=inner><p>{text}</p></div></div>"
        for text in (A, B, C, PARAGRAPH_D)
    ),
    "nested lists": f"<p>{A}</p><ol><li><p>{B}</p><ul><li>Sheep first</li><li>Then cattle</li></ul></li>"
    f"<li><p>{C}</p></li></ol><p>{PARAGRAPH_D}</p>",
    "interview": f"<p>{A}</p><p><strong>Were you warned?</strong></p><p>No.</p><p><strong>What now?</strong></p>"
    f"<p>{C}</p><blockquote><p>{B}</p><p>{PARAGRAPH_D}</p></blockquote>",
}

PAGE_TEMPLATES = {
    "blog": f"""<body class="single single-post"><div id=page class=site><a class=skip-link href=#c>Skip to content</a>
        <header id=masthead class=site-header><p class=site-title><a href=/>Valley Post</a></p>
        <p class=site-description>News from the valley</p><nav class=main-navigation>{NAV_LINKS}</nav></header>
        <div id=content class=site-content><div id=primary class=content-area><main id=main class=site-main>
        <article class="post type-post hentry"><header class=entry-header><h1 class=entry-title>@title</h1></header>
        <div class=entry-content>@body</div><footer class=entry-footer>Posted in <a href=/n>News</a></footer></article>
        <div id=comments class=comments-area><h2 class=comments-title>One thought on this</h2><ol class=comment-list>
        <li class=comment><article class=comment-body><footer class=comment-meta><b>Sam</b> says:</footer>
        <div class=comment-content><p>{COMMENT_TEXT}</p></div></article></li></ol></div></main></div>
        <aside id=secondary class=widget-area><section class=widget><h2>About</h2><p>{PROMO_TEXT}</p></section></aside></div>
        <footer id=colophon class=site-footer><div class=site-info>Made in the valley</div></footer></div>""",
    "newspaper": f"""<div id=cookie-banner><p>We use cookies to improve this site.</p><button>Accept</button></div>
        <header><nav>{NAV_LINKS}</nav></header><main><div class=container><div class=row><div class=col-md-8>
        <ol class=breadcrumb><li><a href=/>Home</a></li><li>Weather</li></ol><article><h1>@title</h1>
        <div class=share-tools><span>Share this</span>{NAV_LINKS}</div><div class=article-body>@body</div>
        <div class=newsletter-signup><h3>Our newsletter</h3><p>{PROMO_TEXT}</p><form><input></form></div></article></div>
        <div class=col-md-4><div class=ad-slot>Advertisement</div><h3>Most read</h3>{NAV_LINKS}</div></div></div></main>
        <footer><p>© 2021 Valley Post</p></footer>""",
    "manual": f"""<div class=related role=navigation><h3>Navigation</h3>{NAV_LINKS}</div><div class=document>
        <div class=documentwrapper><div class=body role=main><section id=floods><h1>@title</h1>@body</section></div>
        </div><div class=toc role=navigation><h3>Table of contents</h3>{NAV_LINKS}<h4>Next topic</h4>
        <p><a href=/n>Droughts</a></p></div></div><div class=footer>© Copyright 2020, the authors.</div>""",
    "utility classes": f"""<div id=root><div class="flex flex-col min-h-screen"><nav class="flex px-4">{NAV_LINKS}</nav>
        <main class=flex-1><div class="mx-auto max-w-2xl"><h1 class="text-3xl font-bold">@title</h1>
        <div class="prose mt-8">@body</div></div></main><footer class="border-t py-8"><p class=text-sm>{PROMO_TEXT}</p>
        </footer></div></div>""",
    "generated names": f"""<div class=css-1x8f><header class=css-9q2k>{NAV_LINKS}</header><div class=css-77ab>
        <article class=css-k3m1><div class=css-0pz4><h1>@title</h1></div><section class=css-u6t2>@body</section>
        </article><aside class=css-b5d8><p>{PROMO_TEXT}</p></aside></div><footer class=css-e4w7>{NAV_LINKS}</footer></div>""",
    "table layout": f"""<body><table><tr><td colspan=2 class=header><b>Valley Post</b></td></tr><tr>
        <td class=menu><a href=/a>Home</a><br><a href=/b>Archive</a><br><a href=/c>Guest book</a></td>
        <td class=content><h1>@title</h1>@body</td></tr><tr><td colspan=2 class=footer>Last changed in May</td></tr>
        </table>""",
    "long thread": f"""<div id=wrapper><div id=header>{NAV_LINKS}</div><div id=main><div class=post><h2>@title</h2>
        <div class=post-body>@body</div></div><div id=comments><h4>12 comments</h4>
        {f"<div class=comment><div class=author>Sam</div><div class=text><p>{COMMENT_TEXT}</p><p>{PROMO_TEXT}</p></div></div>" * 12}
        </div></div><div id=footer>{NAV_LINKS}</div></div>""",
    "foreign names": f"""<div id=kopf>{NAV_LINKS}</div><div id=inhalt><article class=beitrag><h1>@title</h1>@body</article>
        <div id=leserbriefe><h3>Leserbriefe</h3><div class=brief><b>Uli</b><p>{COMMENT_TEXT}</p></div></div></div>
        <div id=spalte><h3>Mehr</h3>{NAV_LINKS}</div><div id=fuss>© 2021 Talbote</div>""",
    "cards": f"""<header>{NAV_LINKS}</header><main><article><header><h1>@title</h1></header>@body</article>
        <section class=more-stories><h2>Read next</h2><div class=grid>
        {f"<a class=card href=/s><h3>Another story</h3><p>{PROMO_TEXT}</p></a>" * 3}
        {f"<div class=card><h3><a href=/s>Yet another story</a></h3><p>{COMMENT_TEXT}</p></div>" * 3}</div></section></main>
        <footer><h4>About us</h4><p>{PROMO_TEXT}</p>{NAV_LINKS}</footer>""",
}


def build_site_page(template: str, body: str) -> tuple[str, str]:
    """Return the rendered HTML page and its expected main text."""
    body_without_inline_tags = re.sub(
        r"</?(?:a|code|span|strong|sup)\b[^>]*>", "", body
    )
    page = template.replace("@title", TITLE).replace("@body", body)
    return page, "\n".join(
        [TITLE, *filter(None, re.split("<[^>]*>", body_without_inline_tags))]
    )
