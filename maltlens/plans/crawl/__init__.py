"""Extract breweries, beers and reviews from crawled pages."""
