"""DataFrame transformations that turn raw feeds into marts, rankings and reports."""
