"""Small pages, written for this library, whose main text is marked.

An element with ``data-main`` is main text.  They show the layouts and the naming habits
that content weights are learned from; their wording does not matter.
"""

PAGES = [
    """<html><head><title>t</title><style>p{}</style><script>x()</script></head><body>
    <header class="site-header"><div class="logo">Our site</div><nav class="menu"><ul><li><a href="/">Home page</a></li><li><a href="/n">All news</a></li></ul></nav></header>
    <div class="breadcrumb breadcrumbs"><a href="/">Home</a> News</div>
    <article data-main="1"><h1>A long bridge opens today</h1><p>The bridge took <b>four years</b> and links two towns that had no road.</p><p>People walked across it <i>all day</i>.</p>
    <blockquote>It is a fine bridge</blockquote><ul><li>Length of the bridge</li><li>Cost of the bridge</li></ul><p>Read <a href="/x">the report</a> about it.</p></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">One more story here</a></li></ul></aside>
    <div class="related recommended"><h3>Related stories</h3><a href="/2">Another story</a></div>
    <section id="comments" class="comments comment-list"><h2>Comments</h2><div class="comment"><p>First reader says a few words here</p></div></section>
    <footer class="site-footer"><p>All rights reserved</p><a href="/i">Imprint</a></footer></body></html>""",
    """<html><body><div id="cookie-notice" class="cookie consent banner" role="dialog"><p>This site uses cookies to work well</p><button>Accept all</button></div>
    <div id="nav" class="navigation navbar" role="navigation"><a href="/a">Shop</a><a href="/b">Help</a></div>
    <div class="ad ads advert advertisement"><p>Buy two lamps and save a lot of money now</p></div>
    <main data-main="1"><div class="content entry post body"><h1>How to plant a tree</h1><p>Dig a hole that is twice as wide as the roots.</p><h2>Water it</h2><p>Water it <em>every week</em> of the first year.<br>Then leave it alone.</p>
    <table><tr><th>Month</th><td>Litres of water</td></tr></table><pre><code>water(tree)</code></pre><figure><figcaption>A young tree in May</figcaption></figure></div></main>
    <form class="newsletter subscribe signup"><label>Your address</label><input name="e"><select><option>Daily mail</option></select><textarea>Write here</textarea><button>Sign up</button></form>
    <div class="share social"><a href="/t">Share this page</a></div><div id="footer" class="footer bottom" role="contentinfo">Contact and terms of use</div></body></html>""",
    """<html><body><div class="topbar header" role="banner">Call us any day</div><div class="alert notice warning" role="alert"><p>We close early on Friday this week</p></div>
    <div id="content" class="article main story text" data-main="1"><h1>The lake is clean again</h1><h3>After ten years</h3><p>Fish came back to the lake <strong>this spring</strong>, and so did the birds.</p>
    <div><span>Swimming is safe</span> from June on.</div><section><h2>What changed</h2><p>Three old pipes were closed.</p><ol><li>The north pipe</li></ol><dl><dt>Lake</dt><dd>A body of water</dd></dl></section></div>
    <div id="sidebar" class="side widget widgets" role="complementary"><p>Weather for the week</p></div><div class="sponsored promo promotion"><p>Paid: a boat for every budget</p></div>
    <div id="disqus" class="comments replies discussion"><article class="comment reply"><p>I swam there as a child and it was cold</p></article></div>
    <nav class="pagination pager"><a href="/2">Next page</a></nav><noscript>Turn on scripts to see more</noscript></body></html>""",
    """<html><body><nav><a href="/">Start</a></nav><div class="ad">Cheap flights to all islands this week only</div><article data-main="1"><h1>Bread</h1><p>Mix flour and water.</p><p>Wait.</p></article>
    <aside>More recipes for you</aside><form><label>Search</label></form><footer>Made by bakers</footer></body></html>""",
    """<html><body class="single-post right-sidebar"><div id="page" class="site"><header class="site-header"><div class="site-branding">Harbour news</div><nav class="menu"><a href="/">Home</a></nav></header>
    <div class="site-content"><main class="site-main" data-main="1"><article class="post hentry"><header class="entry-header"><h1>The ferry runs again</h1></header><div class="entry-content"><p>After a winter in the dock the ferry takes cars to the island again.</p>
    <p>It leaves every hour from six in the morning.</p></div></article></main><aside class="sidebar widget"><p>Tide table for today</p></aside></div><footer class="site-footer"><p>Write to the editors</p></footer></div></body></html>""",
    """<html><body><form id="aspnetForm" method="post" action="/page"><div class="header">Town hall</div><div class="menu"><a href="/a">Offices</a></div>
    <div data-main="1"><h1>New opening hours</h1><p>The office opens at eight from Monday to Thursday and closes at noon on Friday.</p><p>Bring your papers with you.</p></div>
    <div class="footer">Postal address of the town</div></form></body></html>""",
]
