SELECT * FROM {{settle_auctions}}
