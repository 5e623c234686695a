${operators/typed_offers_of staged_offers}
