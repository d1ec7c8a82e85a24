"""Small web pages, made up to train the page-text model.

Elements with the attribute ``keep`` hold main text; all others do not.
"""

PAGES = [
    """<html><head><title>Harbour bridge reopens</title><style>p{color:red}</style></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>
    <div class="ad">Buy two lamps and get one free.</div>
    <article keep><h1 keep>Harbour bridge reopens</h1><p keep>The bridge was closed for repairs since spring. Traffic returned on Monday morning.</p>
    <p keep>Ferries go on until the end of the month, the city said.</p><p keep>More soon.</p></article>
    <footer>&copy; Harbour Post. All rights reserved.</footer></body></html>""",
    """<html><body><header><h1>Garden Club</h1><p>Growing together since 1950.</p></header>
    <div id="cookie-notice" class="notice">This site uses cookies. Read our policy to learn more about them.</div>
    <div class="ads"><p>Sharp shears at half the price, sent to your door for free.</p></div>
    <main keep><h2 keep>Pruning roses</h2><p keep>Cut above an outward bud, and burn what looks ill.</p><ul keep><li keep>Clean the shears before you start.</li>
    <li keep>Never prune in hard frost.</li></ul><blockquote keep>A rose forgives a bad cut, but not a late one.</blockquote></main>
    <aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten fast hedges</a></li><li><a href="/2">Soil for beginners</a></li></ul></aside>
    <footer><p>Contact the club by letter only.</p></footer></body></html>""",
    """<html><body><div class="menu"><a href="/a">Start</a> <a href="/b">Archive</a></div>
    <div class="content" keep><h1 keep>Night trains</h1><div keep>Three new lines will cross the border next year, with sleeping cars on each of them.</div>
    <table keep><tr keep><td keep>Line one</td><td keep>leaves at ten in the evening</td></tr></table>
    <form><p>Enter your address for our newsletter.</p><button>Subscribe</button></form>
    <pre keep>22:00 north station, 06:10 harbour</pre></div>
    <div class="ad">The sea is calling. Book a cabin for two before the summer is over.</div>
    <section class="comments"><h3>Comments</h3><div class="comment"><p>I took the old line for years and would gladly do so again.</p></div><div class="comment"><p>Great news!</p></div></section>
    </body></html>""",
    """<html><body><article keep><header><p>Published in the morning by the editors</p></header><h1 keep>Short notice of a concert</h1>
    <section keep><h2 keep>Programme</h2><p keep>The choir sings old songs of the coast.</p></section>
    <aside class="related"><p>Read also: the choir's last concert was a long evening with many friends.</p></aside>
    <div class="comments"><p>Will there be tickets at the door this time? I could not find any.</p></div></article>
    <div class="banner promo"><p>Fly south this winter, from ninety a seat, and take a friend for half.</p></div><footer>Imprint</footer></body></html>""",
    """<html><body keep><h1 keep>My page</h1><p keep>I write about old radios here, one each month.</p><p keep>This one hummed for a week until I changed the valve.</p></body></html>""",
    """<html><body><nav>Home News</nav><div class="ad">New boots for the whole family. Only this week, and only in our shop.</div><article keep>Text may stand in the article itself, without a paragraph around it.<p keep>Or in one.</p></article>
    <script>var a = "<p>no</p>";</script><noscript>Please turn on scripts to read this page.</noscript><footer>All of this is ours.</footer></body></html>""",
    """Plain text without any markup at all is the main text of its page, whatever it says.""",
    """<p keep>A piece of a page may start with a paragraph.</p><div keep>And go on in a division, without a body around it.</div>""",
    """<html><body><div id="main" keep><div class="post" keep><h2 keep>Bread</h2><p keep>Let the dough rest overnight in a cold room, then bake it hot.</p></div></div>
    <div class="sidebar widget"><p>About me: I bake, I read, and I live by the sea with two cats.</p></div><div class="footer"><p>Written with patience.</p></div></body></html>""",
    """<html><body><article keep><p keep>Back soon.</p></article></body></html>""",
    """<html><body><nav><ul><li><a href="/start">Start</a></li><li><a href="/maps">Maps</a></li><li><a href="/boats">Boats</a></li>
    <li><a href="/inns">Inns</a></li><li><a href="/weather">Weather</a></li><li><a href="/trains">Trains</a></li><li><a href="/shops">Shops</a></li>
    <li><a href="/pictures">Pictures</a></li><li><a href="/letters">Letters</a></li><li><a href="/about">About us</a></li></ul></nav>
    <article keep><h1 keep>Walks by the river</h1><p keep>Each of these takes half a day and ends at a station.</p>
    <ul keep><li keep><a href="/from">From the mill to the old lock</a></li><li keep><a href="/around">Around the island</a></li>
    <li keep><a href="/to">To the springs</a></li></ul>
    <p keep>Take good shoes.</p><ol keep><li keep><a href="/north">North bank</a></li><li keep><a href="/south">South bank</a></li>
    <li keep><a href="/island">Island</a></li><li keep><a href="/mill">Mill</a></li><li keep><a href="/lock">Lock</a></li>
    <li keep><a href="/springs">Springs</a></li><li keep><a href="/ferry">Ferry</a></li></ol></article>
    <aside class="related"><ul><li><a href="/boats">Boats for hire</a></li><li><a href="/inns">Inns nearby</a></li></ul></aside><footer><ul><li><a href="/imprint">Imprint</a></li><li><a href="/contact">Contact</a></li></ul></footer></body></html>""",
    """<html><body><nav><ul><li><a href="/news">News</a></li><li><a href="/town">Town</a></li><li><a href="/country">Country</a></li>
    <li><a href="/sport">Sport</a></li><li><a href="/culture">Culture</a></li><li><a href="/money">Money</a></li><li><a href="/science">Science</a></li>
    <li><a href="/travel">Travel</a></li><li><a href="/letters">Letters</a></li><li><a href="/jobs">Jobs</a></li><li><a href="/cars">Cars</a></li>
    <li><a href="/homes">Homes</a></li></ul></nav>
    <article keep><h1 keep>Old mill burns</h1><p keep>The fire began in the roof at night. Nobody was hurt.</p></article><footer>Ours.</footer></body></html>""",
    """<html><body><div class="menu"><ul><li><a href="/start">Start</a></li><li><a href="/maps">Maps</a></li><li><a href="/boats">Boats</a></li>
    <li><a href="/inns">Inns</a></li><li><a href="/weather">Weather</a></li><li><a href="/trains">Trains</a></li><li><a href="/shops">Shops</a></li>
    <li><a href="/pictures">Pictures</a></li><li><a href="/letters">Letters</a></li><li><a href="/about">About us</a></li></ul></div><main keep><h2 keep>Further reading</h2>
    <ul keep><li keep><a href="/a">A history of clocks</a></li><li keep><a href="/the">The long pendulum</a></li>
    <li keep><a href="/springs">Springs and weights</a></li></ul><p keep>All of these are in the town library.</p></main></body></html>""",
    """<html><body><main keep><h1 keep>Closed</h1><p keep>No more today.</p></main><footer><p>Ours.</p></footer></body></html>""",
]
