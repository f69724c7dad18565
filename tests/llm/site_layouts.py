"""HTML test templates modeled on common publishing systems. All of their text is synthetic.

In a layout, ``[n]`` is a placeholder for n words of article text and ``(n)`` for n words of
boilerplate.
"""

import re
from itertools import count

from tests.llm.corpora import generate_text

MENU = "<ul>" + '<li><a href="/x">(2)</a></li>' * 7 + "</ul>"
ARTICLE_HTML = "<p>[60]</p><p>[20] <a href=/y>[3]</a> [25]</p><h2>[4]</h2><p>[45]</p>"

LAYOUTS = {
    "blog with meta lines": f"""
        <a class="skip-link screen-reader-text" href="#c">(3)</a><header id=masthead>{MENU}</header>
        <main id=main class=site-main><article class="post-7 post type-post hentry tag-social">
        <header class=entry-header><h1 class=entry-title>[6]</h1></header>
        <div class=entry-content>{ARTICLE_HTML}
        <div class="sharedaddy sd-sharing-enabled"><h3 class=sd-title>(2)</h3>{MENU}</div>
        <div id=jp-relatedposts class=jp-relatedposts><h3>(1)</h3><p>(25)</p></div></div>
        <footer class=entry-footer>(9)</footer></article>
        <div id=comments class=comments-area><ol><li><article>
        <p>(90)</p></article></ol></div></main>
    """,
    "encyclopedia": f"""
        <div id=mw-head>{MENU}</div><main id=content class=mw-body><h1 id=firstHeading>[3]</h1>
        <div id=bodyContent><div class=mw-parser-output><p>[70]</p>
        <div id=toc class=toc role=navigation>{MENU}</div>
        <h2><span class=mw-headline id=Menu>[1]</span></h2>{ARTICLE_HTML}
        <div class=navbox><table><tr><th>(2)<td>{MENU}</table></div></div></div></main>
        <div id=footer>(40)</div>
    """,
    "manual": f"""
        <div class=related role=navigation>{MENU}</div><div class=document>
        <div class=body role=main>
        <section id=forms><h1>[3]</h1><p>[40]</p>
        <div class="admonition note"><p class=admonition-title>[1]</p><p>[20]</p></div>
        <div class=section id=navigation><h2>Navigation</h2><p>[50]</p></div>
        <div class=section id=cookie-consent><h2>Cookie consent</h2><p>[30]</p></div></section>
        </div></div><div class=sphinxsidebar>{MENU}</div><div class=footer>(12)</div>
    """,
    "news with inserts": f"""
        <div id=onetrust-banner-sdk><p>(70)</p></div><header>{MENU}</header><main><article>
        <h1>[9]</h1><p class=standfirst>[25]</p><div class=article__body><p>[50]</p>
        <div class="dfp-ad dfp-ad--inline"><span>(1)</span></div><p>[40]</p>
        <div class=newsletter-callout><h3>(5)</h3><p>(22)</p></div><p>[44]</p>
        <div class=inline-promo-teaser><p>(18)</p></div><p>[35]</p>
        <div class=c-advert__label>(4)</div><p>[30]</p></div>
        <section class=recommended-stories><h2>(3)</h2><p>(20)</p><p>(20)</p></section>
        </article></main><footer>(30)</footer>
    """,
    "tables for layout": f"""
        <table><tr><td colspan=2><a href=/>(2)</a> | <a href=/a>(1)</a> | <a href=/b>(1)</a>
        <tr><td width=150>{MENU}<td><font size=4><b>[5]</b></font><br><br>[80]<br><br>[70]
        <tr><td colspan=2 class=copyright><font size=1>(14)</font></table>
    """,
    "utility classes": f"""
        <div class="flex items-center">{MENU}</div><div class="mx-auto max-w-2xl">
        <h1 class="text-3xl font-bold">[7]</h1><div class="prose overflow-hidden">{ARTICLE_HTML}</div></div>
        <div class="border-t py-4">{MENU}</div>
    """,
    "utility classes in an article": f"""
        <nav>{MENU}</nav><article><h1>[7]</h1><p>[40]</p>
        <div class="rounded overflow-hidden"><p>[30]</p></div>
        <span class=sr-only>(4)</span><p class=hidden-print>[20]</p><p>[40]</p></article>
    """,
    "fields": f"""
        <div id=page><div id=navbar>{MENU}</div><div class="region region-content">
        <h1 class=page-header>[6]</h1><div class="node node-article">
        <div class="field field-name-body"><div class=field-items>
        <div class="field-item even">{ARTICLE_HTML}
        </div></div></div><div id=comments class=comment-wrapper><p>(80)</p></div></div></div></div>
    """,
    "title above the body": f"""
        <header>{MENU}</header><main><div class=hero><h1>[8]</h1></div>
        <div itemprop=articleBody>{ARTICLE_HTML}</div>
        <section id=discussion><h3>(2)</h3><div><b>(2)</b><p>(50)</p></div></section></main>
    """,
    "title outside the article": f"""
        <nav>{MENU}</nav><div class=wrap><h1>[8]</h1><article>{ARTICLE_HTML}</article></div>
        <footer>(20)</footer>
    """,
    "site name as first heading": f"""
        <div id=header><h1><a href=/>(2)</a></h1><p>(8)</p></div><div id=content>
        <div class=post><h2>[6]</h2><div class=entry>{ARTICLE_HTML}</div></div>
        <h3 id=comments>(5)</h3><ol class=commentlist><li><p>(70)</p></ol>
        <div id=respond><h3>(3)</h3><p>(16)</p><form><p>(5)</p></form></div></div>
    """,
    "hosted comments in the article": f"""
        <article><h1>[6]</h1>{ARTICLE_HTML}<div id=disqus_thread><p>(60)</p><p>(40)</p></div></article>
    """,
    "comments as nested articles": f"""
        <article><h1>[6]</h1>{ARTICLE_HTML}<section>
        <article itemprop=comment><p>(40)</p></article>
        <article itemscope itemtype="https://schema.org/Comment"><p>(50)</p></article>
        </section></article>
    """,
    "comment section by a compound name": f"""
        <main><h1>[6]</h1>{ARTICLE_HTML}<section class=comments-feed><h2>(2)</h2><p>(60)</p></section>
        </main>
    """,
    "labelled regions": f"""
        <main><h1>[6]</h1>{ARTICLE_HTML}<div aria-label="Advertisement"><p>(20)</p></div><p>[30]</p>
        <section aria-label="Comments"><p>(70)</p></section>
        <div role=alertdialog><p>(40)</p></div></main>
    """,
    "generated class names": f"""
        <div class=css-1x2ad3>{MENU}</div><article class=css-9ad0e1><h1 class=e1ad4x>[6]</h1>
        <div class=css-53u6y8><p class=css-at9mc1>[50]</p></div>
        <div class=jsx-41ad77><p>[50]</p></div><div data-testid=ad-slot class=css-8a>(12)</div>
        <div class=css-53u6y8><p>[50]</p></div></article>
    """,
    "privacy notice on a bare page": f"""
        <div class=gdpr><p>(60)</p></div><div><h1>[5]</h1>{ARTICLE_HTML}</div>
        <div class=legal><p>(35)</p></div>
    """,
    "lists and quotations": f"""
        <nav>{MENU}</nav><article><h1>[4]</h1><p>[20]</p><ul><li>[3]<li>[2]<li>[4]</ul>
        <blockquote><p>[25]</p><footer>[3]</footer></blockquote>
        <figure><img src=a.png><figcaption>[9]</figcaption></figure>
        <ol><li><p>[12]</p><li><p>[9]</p></ol></article><aside>(50)</aside>
    """,
    "paywall and tags": f"""
        <article><h1>[8]</h1>{ARTICLE_HTML}<div class=paywall><h3>(5)</h3><p>(30)</p></div>
        <div class=tags>{MENU}</div></article>
    """,
    "teasers before the story": f"""
        <div class=top-stories><article><h3><a href=/1>(8)</a></h3><p>(20)</p></article>
        <article><h3><a href=/2>(8)</a></h3><p>(20)</p></article></div>
        <div class=story><h1>[7]</h1>{ARTICLE_HTML}</div><div id=foot>(25)</div>
    """,
    "hosted blog": f"""
        <div class=header-outer><h1 class=title><a href=/>(3)</a></h1></div><div class=main-outer>
        <div class="main section" id=main><div class="post hentry">
        <h3 class="post-title entry-title">[6]</h3><div class="post-body entry-content">{ARTICLE_HTML}</div>
        <div class=post-footer>(12)</div></div><div class=comments id=comments><p>(70)</p></div>
        <div class=blog-pager>{MENU}</div></div></div><div class=column-right-outer>
        <aside>(60)</aside>
    """,
    "membership blog": f"""
        <header id=gh-head class=gh-head>{MENU}</header><main class=gh-main>
        <article class="gh-article post tag-ads no-image">
        <header class="gh-article-header gh-canvas">
        <h1 class=gh-article-title>[7]</h1><p class=gh-article-excerpt>[18]</p></header>
        <section class="gh-content gh-canvas">{ARTICLE_HTML}<div class="kg-card kg-callout-card">[14]</div>
        </section><section class="gh-comments gh-canvas"><p>(40)</p></section></article></main>
    """,
    "mailed letter": f"""
        <div class=main-menu>{MENU}</div><article class="typography newsletter-post post">
        <div class=post-header><h1 class=post-title>[6]</h1><h3 class=subtitle>[10]</h3></div>
        <div class=available-content><div class="body markup"><p>[70]</p>
        <div class=subscription-widget-wrap><div class="subscription-widget show-subscribe">
        <p>(18)</p>
        </div></div><p>[60]</p></div></div></article>
    """,
    "grid framework": f"""
        <nav class="navbar navbar-expand-lg">{MENU}</nav><div class=container><div class=row>
        <div class="col-md-8 blog-main"><h1 class="mt-4">[5]</h1>{ARTICLE_HTML}
        <div class="card comment-form-card"><h5>(3)</h5></div></div>
        <div class="col-md-4 blog-sidebar"><h4>(1)</h4><p>(55)</p></div></div></div>
        <div class=blog-footer><p>(16)</p></div>
    """,
    "recipe": f"""
        <main><article class="post category-cookies"><h1>[4]</h1><p>[80]</p>
        <div class="recipe-card cookie-recipe"><h2>[3]</h2><ul><li>[4]<li>[5]</ul><p>[40]</p></div>
        <div class="adthrive-ad adthrive-content">(3)</div><p>[20]</p></article></main>
    """,
    "broadcaster": f"""
        <header>{MENU}</header><main id=main-content><article>
        <div data-component=headline-block><h1 class="sc-518485e5-0 bWszMR">[9]</h1></div>
        <div data-component=text-block class="sc-18fde0d6-0 dlWCEZ"><p class=fYAdXe>[60]</p></div>
        <div data-component=ad-slot class=bAdXkq>(2)</div>
        <div data-component=text-block class="sc-18fde0d6-0 kAdNav"><p>[60]</p></div>
        <div data-component=tags>{MENU}</div></article></main>
    """,
    "paper": f"""
        <nav>{MENU}</nav><article><h1>[12]</h1><section id=abstract><h2>Abstract</h2><p>[70]</p>
        </section><section id=related-work><h2>Related work</h2><p>[80]</p></section>
        <section id=informed-consent><h2>[2]</h2><p>[20]</p></section>
        <section aria-label="Data sharing statement"><p>[20]</p></section>
        <section id=discussion><h2>Discussion</h2><p>[60]</p></section></article>
    """,
    "documentation with a side menu": f"""
        <div class=wy-grid-for-nav><nav class=wy-nav-side>{MENU}</nav>
        <section class=wy-nav-content-wrap><div class=wy-nav-content><div class=rst-content>
        <div role=navigation aria-label="Page navigation">{MENU}</div><div role=main class=document>
        <div itemprop=articleBody><h1>[3]</h1>{ARTICLE_HTML}</div></div><footer>(14)</footer>
    """,
    "public service": f"""
        <div class=gov-cookie-banner role=region aria-label="Cookies on this site"><p>(55)</p></div>
        <div class=gov-breadcrumbs>{MENU}</div><main role=main><h1>[5]</h1>
        <div class=gov-speak>{ARTICLE_HTML}
        <div class="application-notice info-notice"><p>[18]</p></div></div>
        <div class=gem-c-related-navigation><h2>(2)</h2>{MENU}</div></main>
    """,
    "page builder": f"""
        <div class="builder builder-location-header">{MENU}</div><div class="builder builder-12">
        <div class="builder-widget builder-widget-heading"><div class=builder-widget-container>
        <h1 class=builder-heading-title>[6]</h1></div></div>
        <div class="builder-widget builder-widget-text-editor"><div class=builder-widget-container>
        {ARTICLE_HTML}</div></div></div><div class="builder builder-location-footer"><p>(40)</p></div>
    """,
    "body beside a sidebar": f"""
        <header>{MENU}</header><article><h1>[8]</h1><p class=dek>[30]</p>
        <figure><figcaption>[25]</figcaption></figure><div class=l-sidebar-fixed>
        <div class=l-col__main>{ARTICLE_HTML}</div><div class=l-col__sidebar>
        <p>(30)</p></div></div></article>
    """,
    "body in several chunks": f"""
        <article><h1>[8]</h1><div class="grid grid-layout--adrail"><p class=paywall>[70]</p></div>
        <div class="ad-stickyhero">(2)</div><div class="grid grid-layout--adrail">
        <p class=paywall>[70]</p></div><div class=ContentFooterWrapper-jVNdRG>(15)</div></article>
    """,
    "server form": f"""
        <form id=aspnetForm><div id=ctl00_Header1_pnlHeader>{MENU}</div>
        <div id=ctl00_ContentPlaceHolder1_pnlBody><h1>[5]</h1>{ARTICLE_HTML}</div>
        <div id=ctl00_pnlComments><p>(45)</p></div><div id=ctl00_pnlFooter>(20)</div></form>
    """,
    "plain essay": f"<h1>[4]</h1>{ARTICLE_HTML}<hr><h2>[2]</h2><pre>[30]</pre><p>[15]</p>",
    "chapters": "<p>[30]</p><h1>[2]</h1><p>[90]</p><h1>[3]</h1><p>[80]</p>",
    "terms of use": f"""
        <header>{MENU}</header><div class=page-title><h1>[3]</h1></div>
        <div class=legal-content>{ARTICLE_HTML}</div><footer>(20)</footer>
    """,
    "live report": f"""
        <main><h1>[8]</h1><p>[25]</p><article><h2>[6]</h2><p>[50]</p></article>
        <article><h2>[5]</h2><p>[45]</p></article><article><h2>[7]</h2><p>[40]</p></article>
        <article><h2>[4]</h2><p>[55]</p></article></main><footer>{MENU}</footer>
    """,
    "unnamed banner above the title": f"""
        <div class=hinweis><p>(45)</p></div><div>{MENU}</div><div id=inhalt><h1>[5]</h1>{ARTICLE_HTML}</div>
    """,
    "site name above an article": f"""
        <div id=top><h1>(2)</h1></div><article><h2>[6]</h2>{ARTICLE_HTML}</article><div id=bottom>(15)</div>
    """,
    "content management": f"""
        <div class=moduletable_menu>{MENU}</div>
        <div class=item-page itemscope itemtype="https://schema.org/Article">
        <div class=page-header><h1 itemprop=headline>[6]</h1></div>
        <div itemprop=articleBody>{ARTICLE_HTML}</div><ul class="pager pagenav"><li><a href=/n>(1)</a></ul>
        </div><div id=jc><div id=comments-list><p>(50)</p></div></div>
    """,
    "static site": f"""
        <header class=site-header role=banner>{MENU}</header>
        <main class=page-content aria-label=Content>
        <article class="post h-entry" itemscope itemtype="http://schema.org/BlogPosting">
        <header class=post-header><h1 class="post-title p-name" itemprop="name headline">[6]</h1>
        </header><div class="post-content e-content" itemprop=articleBody>{ARTICLE_HTML}
        <div class="language-c highlighter-rouge"><pre>
        <code>[9] <span class=c1>[4]</span></code></pre>
        </div></div><nav class=paginav>{MENU}</nav></article></main>
    """,
    "magazine theme": f"""
        <div class=td-header-wrap>{MENU}</div><article class="post td-post-template-2">
        <div class=td-crumb-container><div class=entry-crumbs>
        <a href=/>(1)</a> <a href=/c>(1)</a></div>
        </div><h1 class=entry-title>[8]</h1><div class=td-post-sharing-top>{MENU}</div>
        <div class=td-post-content>{ARTICLE_HTML}</div><div class=td_block_related_posts><p>(30)</p></div>
        </article>
    """,
    "block theme": f"""
        <header class=wp-block-template-part>{MENU}</header>
        <main class="wp-block-group is-layout-flow">
        <h1 class=wp-block-post-title>[6]</h1><div class="entry-content has-global-padding">{ARTICLE_HTML}
        <div class=wp-block-media-text><div class=wp-block-media-text__content>
        <p>[20]</p></div></div>
        </div><div class=wp-block-comments><h2>(3)</h2><p>(300)</p></div></main>
    """,
    "short note with a long thread": f"""
        <nav>{MENU}</nav><article><h1>[3]</h1><p>[15]</p>
        <div class=js-comments-feed><p>(200)</p><p>(150)</p></div></article>
    """,
    "press release": f"""
        <div id=topnav>{MENU}</div><div id=wrapper><div id=leftnav>{MENU}</div><div id=maincontent>
        <h1>[11]</h1>{ARTICLE_HTML}<table><tr><th>[1]<th class=share-price>[2]<tr><td>[1]<td>[1]</table>
        <p>[30]</p></div></div><div id=pagefooter><p>(35)</p></div>
    """,
    "accelerated page": f"""
        <amp-sidebar id=side layout=nodisplay>{MENU}</amp-sidebar><article><h1>[7]</h1><p>[60]</p>
        <amp-ad width=300 height=250><div placeholder>(3)</div></amp-ad><p>[50]</p></article>
        <amp-consent><p>(50)</p></amp-consent>
    """,
    "repository page": f"""
        <header class=AppHeader>{MENU}</header><main>
        <div class="Layout Layout--sidebarPosition-end">
        <div class=Layout-main><table><tr><td><a href=/f>(1)</a><td>(6)</table>
        <article class="markdown-body entry-content" itemprop=text><div class=markdown-heading>
        <h1>[2]</h1><a id=user-content-ads class=anchor aria-label="Permalink: ads"></a></div>{ARTICLE_HTML}
        </article></div><div class=Layout-sidebar><p>(25)</p></div></div></main>
    """,
    "questions that fold": f"""
        <nav>{MENU}</nav><main><h1>[3]</h1><details><summary>[7]</summary><p>[40]</p></details>
        <div class=accordion-item><h2 class=accordion-header><button>[8]</button></h2>
        <div class=accordion-body>[45]</div></div></main>
    """,
    "interview": f"""
        <article><h1>[9]</h1><p>[60]</p><p class=question>[12]</p><p class=answer>[70]</p>
        <div class=pull-quote>[14]</div><p class=question>[9]</p><p class=answer>[50]</p></article>
        <div class=most-read>{MENU}</div>
    """,
    "footnotes": """
        <article><h1>[5]</h1><p>[70] <sup><a href=#fn1 role=doc-noteref>[1]</a></sup></p>
        <section class=footnotes role=doc-endnotes><ol><li id=fn1>
        <p>[18]</p></ol></section></article>
    """,
    "mail archive": f"""
        <h1>[7]</h1>{MENU.replace('(2)', '(1)')}<hr><pre>[160]</pre><hr>{MENU}
    """,
    "shop article": f"""
        <div class="shop-section shop-section-group-header-group">
        <div class=announcement-bar>(9)</div>
        {MENU}</div><main id=MainContent role=main><article class=article-template>
        <header class=page-width><h1 class=article-template__title>[6]</h1></header>
        <div class=article-template__social-sharing>(3)</div>
        <div class="article-template__content rte">{ARTICLE_HTML}</div>
        <div class=article-template__comment-wrapper><p>(45)</p></div></article></main>
    """,
    "rail before the story": f"""
        <div class=left-sidebar-area><p>(120)</p></div><div class=content-area>
        <h2>[6]</h2>{ARTICLE_HTML}</div>
        <div class=site-info-footer>(15)</div>
    """,
    "style modules": f"""
        <div class=Navbar_root__3fAd2>{MENU}</div><div class=Post_root__x91Ad><h1>[6]</h1>
        <div class=Post_body__Ad7kq><p>[70]</p><div class=AdSlot_frame__2mZx1>(10)</div>
        <p>[60]</p></div>
        </div><div class=Comments_list__k2J9s><p>(80)</p></div>
        <div class=Footer_root__9aB3c>(20)</div>
    """,
    "next story loaded below": f"""
        <main><article><h1>[8]</h1>{ARTICLE_HTML}</article>
        <article class=next-up><h2><a href=/n>(8)</a></h2><p>(200)</p></article></main>
    """,
    "help centre": f"""
        <nav class=sub-nav>{MENU}</nav><article class=article><header class=article-header>
        <h1>[7]</h1></header><section class=article-info>
        <div class=article-body>{ARTICLE_HTML}</div></section>
        <footer><div class=article-votes>(6)</div></footer>
        <section class=article-relatives><section class=related-articles>
        <h2>(2)</h2>{MENU}</section>
        </section><div class=article-comments><p>(60)</p></div></article>
    """,
    "poem": "<nav><a href=/>(1)</a></nav><div><h1>[2]</h1>"
    + "<p>[5]<br>[6]<br>[5]<br>[4]</p>" * 4,
    "gallery": f"""
        <header>{MENU}</header><article><h1>[6]</h1><p>[30]</p>
        {'<div class=gallery-slide><img src=a.jpg><div class=slide-caption>[25]</div></div>' * 3}
        <div class=gallery-nav-controls>(4)</div></article>
    """,
    "book chapter": f"""
        <div class=navheader><table><tr><td><a href=p>(1)</a><td>(4)<td>
        <a href=n>(1)</a></table></div>
        <div class=chapter><div class=titlepage><div><div><h2 class=title>[4]</h2></div></div></div>
        {ARTICLE_HTML}</div><div class=navfooter><table><tr><td>(5)<td><a href=h>(1)</a>
        <td>(5)</table></div>
    """,
    "overlay after the story": f"""
        <div id=app><div><h1>[7]</h1>{ARTICLE_HTML}</div></div>
        <div id=cmp-root><div role=dialog aria-modal=true><h1>(4)</h1><p>(260)</p></div></div>
    """,
}


def filled(layout, seed=0):
    """Fill the layout's placeholders and return the page HTML and its expected article text."""
    seeds, article_parts = count(100 * seed), []

    def fill_placeholder(match):
        if match["title"]:
            article_parts.append(match["title"])
            return match[0]
        text = " ".join(generate_text(next(seeds), int(match["size"])).split())
        article_parts.extend([text] * match[0].startswith("["))
        return text

    html = re.sub(
        r"[\[(](?P<size>\d+)[\])]|<h2>(?P<title>[A-Z][a-z ]+)", fill_placeholder, layout
    )
    return f"<!doctype html><html><body>{html}</body></html>", " ".join(article_parts)
