"""Apply link and title change feeds to a crawl and measure their impact."""
