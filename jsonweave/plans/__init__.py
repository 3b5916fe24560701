"""DataFrame-to-DataFrame plans of the crawl: snapshot, decoding and the questions asked of it."""
