SELECT * FROM {read_sellers}
