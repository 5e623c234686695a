"""Boundary tests for each report, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from farewatch.operators.ordering import LARGE_GROUP_SETTING
from tests.builders import day, itinerary, leg, loaded, search, segment, snapshot

DEPARTURE = datetime(2024, 4, 1, 4)


def make_fare(
    price, fetch_day=0, flight="1", days_later=0, route="AAA ZZZ", hour=4, **columns
):
    origin, destination = route.split()
    return {
        "price": price,
        "fetch_date": day(fetch_day),
        "flight_number": flight,
        "origin": origin,
        "destination": destination,
        "departure_time": DEPARTURE.replace(hour=hour) + timedelta(days=days_later),
        **columns,
    }


def table(*fares):
    return [loaded(row_id, **columns) for row_id, columns in enumerate(fares, 1)]


def make_fare_series(prices_by_day, **columns):
    return [
        make_fare(price, fetch_day, **columns)
        for fetch_day, price in prices_by_day.items()
    ]


def test_daily_lowest_fares(worked):
    prices = table(
        make_fare(100, flight="late", hour=9),
        make_fare(100, flight="early", marketing_carrier=None),
        *[make_fare(400)] * 3,
        make_fare(201),
        make_fare(0),
        make_fare(None),
    )
    columns = (
        "offers lowest_price median_price highest_price flight_number marketing_carrier"
    )
    expected = [(4, 100, 150.5, 400, "early", None)]
    worked("daily_lowest_fares", columns, expected, price_history=prices)


@pytest.fixture(params=["100000", "4"], ids=["ordinary", "with_a_large_group"])
def odd_prices(request, configured):
    """Fares with null keys, null and duplicate ids, and duplicates whose lowest id comes last."""
    configured({LARGE_GROUP_SETTING: request.param})
    null_keys = dict.fromkeys(
        ["origin", "departure_time", "fetch_date", "marketing_carrier"]
    )
    return [
        loaded(9, **make_fare(100, flight="reloaded")),
        loaded(5, **make_fare(100, flight="tied", marketing_carrier="")),
        loaded(None, **make_fare(100, flight="reloaded")),
        loaded(2, **make_fare(100, flight="reloaded")),
        loaded(5, **make_fare(300, layover="")),
        loaded(5, **make_fare(300, layover=None)),
        *[loaded(7, **make_fare(50) | null_keys)] * 2,
        loaded(None, **make_fare(70) | null_keys),
        loaded(8, **make_fare(0, route="BBB ZZZ")),
    ]


def test_daily_lowest_fares_handles_null_keys_and_duplicate_ids(worked, odd_prices):
    columns = (
        "origin fetch_date offers lowest_price median_price highest_price flight_number"
    )
    expected = [
        ("AAA", day(0), 4, 100, 200.0, 300, "reloaded"),
        (None, None, 2, 50, 60.0, 70, "1"),
    ]
    worked("daily_lowest_fares", columns, expected, price_history=odd_prices)


def test_fare_calendar_window_is_plus_or_minus_three_days(worked):
    prices = table(
        *make_fare_series({0: 50, 1: 50, 2: 300}),
        make_fare(200, days_later=3),
        make_fare(99, days_later=4),
    )
    columns = "travel_date current_price record_price record_date best_nearby_date"
    expected = [
        (day(31), 300, 50, day(0), day(34)),
        (day(34), 200, 200, day(0), day(35)),
        (day(35), 99, 99, day(0), day(35)),
    ]
    worked("fare_calendar", columns, expected, price_history=prices)


def test_price_changes_compare_across_date_gaps(worked):
    prices = table(*make_fare_series({0: 200, 1: 200, 2: 0, 5: 150}), make_fare(900, 5))
    columns = "fetch_date previous_date previous_price price change_percent"
    worked(
        "price_changes",
        columns,
        [(day(5), day(1), 200, 150, -25.0)],
        price_history=prices,
    )


def test_recurring_price_starts_new_period(worked):
    prices = table(*make_fare_series({0: 5, 3: 5, 4: 6, 6: 5}))
    expected = [(5, day(0), day(4), day(3), 2), (6, day(4), day(6), day(4), 1)]
    expected += [(5, day(6), None, day(6), 1)]
    columns = "price valid_from valid_to last_seen observations"
    worked("price_periods", columns, expected, price_history=prices)


def test_rolling_window_spans_seven_calendar_days(worked):
    prices = table(*make_fare_series({0: 100, 6: 300, 7: 500}))
    expected = [
        (1, 100.0, 100, 100, 1.0),
        (2, 200.0, 100, 300, 1.5),
        (2, 400.0, 300, 500, 1.25),
    ]
    columns = "week_days week_mean week_min week_max ratio_to_mean"
    worked("rolling_fare_stats", columns, expected, price_history=prices)


def test_booking_curve_excludes_post_departure_and_single_observation_fares(worked):
    prices = table(
        *make_fare_series({24: 100, 25: 200, 31: 400, 32: 9}),
        make_fare(7, days_later=1),
    )
    columns = "weeks_ahead observations trips median_price median_relative"
    expected = [(1, 1, 1, 100.0, 0.5), (0, 2, 1, 300.0, 1.5)]
    worked("booking_curve", columns, expected, price_history=prices)


def test_wait_advice_requires_strictly_lower_later_fare(worked):
    prices = table(*make_fare_series({0: 300, 2: 200, 5: 200, 6: 250, 32: 1}))
    expected = [(200, 2, 100, "wait"), (200, 3, 0, "buy"), (250, 1, -50, "buy")]
    expected += [(None, None, None, "buy")]
    columns = "best_later_price wait_days saving advice"
    worked("buy_or_wait_hindsight", columns, expected, price_history=prices)


def test_offer_churn_distinguishes_relisted_from_new_flights(worked):
    listings = {0: "aab", 1: "bc", 4: "acd"}
    prices = table(
        *[
            make_fare(None, n, flight)
            for n, flights in listings.items()
            for flight in flights
        ]
    )
    expected = [(day(1), day(0), 1, 1, 1, 0), (day(4), day(1), 1, 2, 1, 1)]
    columns = "fetch_date previous_date kept added withdrawn returned"
    worked("offer_churn", columns, expected, price_history=prices)


def test_outliers_exceed_five_deviations_from_median(worked):
    varied_prices = [49, 50, 90, 90, 100, 100, 100, 110, 110, 150, 151]
    zero_deviation_fares = [
        make_fare(price, n, days_later=1) for n, price in enumerate([5, 5, 5, 900])
    ]
    prices = table(
        *[make_fare(price, n) for n, price in enumerate(varied_prices)],
        make_fare(49),
        *zero_deviation_fares,
    )
    expected = [(1, 49, 100.0, 10.0, "low"), (11, 151, 100.0, 10.0, "high")]
    worked(
        "fare_outliers",
        "id price median_price deviation side",
        expected,
        price_history=prices,
    )


def test_fare_index_includes_only_ratios_between_half_and_two(worked):
    prices = table(
        *make_fare_series({0: 100, 3: 200, 4: 100, 5: 49}, flight="a"),
        *make_fare_series({0: 100, 3: 201}, flight="b"),
        *make_fare_series({3: 100, 4: 200}, flight="c"),
    )
    expected = [(day(0), 0, 1.0, 100.0), (day(3), 1, 2.0, 200.0)]
    expected += [(day(4), 2, 1.0, 200.0), (day(5), 0, 1.0, 200.0)]
    columns = "fetch_date matched_flights link_ratio fare_index"
    worked("chained_fare_index", columns, expected, price_history=prices)


def test_carrier_route_shares_counts_ties_as_wins_and_keeps_null_carrier(worked):
    prices = table(
        *make_fare_series({0: 100, 1: 300, 2: 500}),
        *[make_fare(100, marketing_carrier=None)] * 2,
    )
    expected = [("Aurora", 3, 0.75, 300.0, 3, 3), (None, 1, 0.25, 100.0, 1, 1)]
    columns = "marketing_carrier offers offer_share median_price contests wins"
    worked("carrier_route_shares", columns, expected, price_history=prices)


def test_carrier_route_shares_handles_null_keys_and_duplicate_ids(worked, odd_prices):
    other_trip = table(
        *[make_fare(200, flight=flight, days_later=1) for flight in "ab"]
    )
    expected = [
        ("AAA", "Aurora", 5, 5 / 6, 200.0, 2, 2),
        ("AAA", "", 1, 1 / 6, 100.0, 1, 1),
        (None, None, 2, 1.0, 60.0, 1, 1),
    ]
    columns = "origin marketing_carrier offers offer_share median_price contests wins"
    worked(
        "carrier_route_shares", columns, expected, price_history=odd_prices + other_trip
    )


def test_stop_savings_require_direct_fare_baseline(worked):
    prices = table(
        *make_fare_series({0: 200, 1: 200}, duration=100),
        *make_fare_series({0: 100, 1: 200, 2: 1}, num_stops=1, duration=160),
        make_fare(100, num_stops=1, duration=140),
    )
    columns = "num_stops comparisons cheaper median_price_ratio median_extra_minutes"
    worked("stop_savings", columns, [(1, 2, 1, 0.75, 50.0)], price_history=prices)


def test_connection_under_one_hour_is_tight(worked):
    def make_connection(onward_departure):
        inbound = segment("AAA", "HUB", arrival="2024-04-01T23:00:00")
        return itinerary(
            leg(segments=[inbound, segment("HUB", "ZZZ", departure=onward_departure)])
        )

    departures = [
        "2024-04-01T23:59:00",
        *["2024-04-02T00:00:00"] * 2,
        "2024-04-01T22:59:00",
    ]
    history = [snapshot(1, *map(make_connection, departures))]
    columns = "airport connections tight overnight median_minutes max_minutes"
    expected = [("HUB", 2, 1, 1, 59.5, 60.0)]
    worked("layover_airport_stats", columns, expected, snapshot_history=history)


def test_codeshare_pairs(worked):
    pairs = [
        ("1", "A", "A"),
        ("2", "A", "B"),
        ("2", "A", "B"),
        ("3", "A", "C"),
        ("4", "A", ""),
    ]
    pairs += [("5", "B", "A"), ("6", "A", "A")]
    prices = table(
        *[
            make_fare(0, 0, n, marketing_carrier=m, operating_carrier=o)
            for n, m, o in pairs
        ]
    )
    expected = [
        ("A", "B", 1, 0.25, True),
        ("A", "C", 1, 0.25, False),
        ("B", "A", 1, 1.0, True),
    ]
    columns = "marketing_carrier operating_carrier flights share_of_seller mutual"
    worked("codeshare_pairs", columns, expected, price_history=prices)


def test_best_tradeoff_offers_are_pareto_optimal_in_price_duration_and_stops(worked):
    offers = [
        (100, 600, 1),
        (100, 600, 1),
        (100, 601, 1),
        (200, 600, 0),
        (300, 599, 2),
        (9, 0, 0),
    ]
    prices = table(
        *[
            make_fare(p, duration=minutes, num_stops=stops)
            for p, minutes, stops in offers
        ]
    )
    worked("best_tradeoff_offers", "id", [(1,), (4,), (5,)], price_history=prices)


def test_departure_slot_hour_boundaries(worked):
    price_by_hour = {5: 10, 6: 20, 11: 41, 18: 80}
    prices = table(
        *[make_fare(price, 1, hour=hour) for hour, price in price_by_hour.items()],
        make_fare(1, hour=5),
    )
    columns = "weekday flights night_price morning_price afternoon_price evening_price"
    worked(
        "departure_slot_fares",
        columns,
        [(1, 4, 10.0, 30.5, None, 80.0)],
        price_history=prices,
    )


def test_rollup_distinguishes_null_carrier_from_subtotal(worked):
    prices = table(
        make_fare(100), make_fare(100), make_fare(300, marketing_carrier=None)
    )
    month = date(2024, 4, 1)
    expected = [(4, month, "Aurora", 1, 1, 100.0), (4, month, None, 1, 1, 300.0)]
    expected += [
        (depth, month if depth else None, None, 2, 1, 200.0) for depth in range(4)
    ]
    columns = "depth travel_month marketing_carrier offers flights mean_price"
    worked("fare_rollup", columns, expected, price_history=prices)


def test_top_five_cheapest_destinations_break_ties_by_code_point(worked):
    fares = [make_fare(10, route=f"AAA {code}") for code in "aFEDCB"]
    prices = table(
        *fares,
        make_fare(10, route="AAA B", days_later=-31),
        make_fare(1, days_later=-32),
    )
    expected = [
        (1, "B", day(0)),
        *[(n, code, day(31)) for n, code in enumerate("CDEF", 2)],
    ]
    columns = "price_rank destination travel_date"
    worked("cheapest_destinations", columns, expected, price_history=prices)


def test_round_trip_return_window_is_1_to_28_days(worked):
    return_prices = {0: 1, 1: 70, 28: 60, 29: 2}
    prices = table(
        make_fare(100),
        *[
            make_fare(p, days_later=n, route="ZZZ AAA")
            for n, p in return_prices.items()
        ],
    )
    columns = "origin return_options return_date return_price total_price"
    worked(
        "round_trip_fares",
        columns,
        [("AAA", 2, day(59), 60, 160)],
        price_history=prices,
    )


def test_self_transfer_requires_layover_of_2_to_24_hours(worked):
    def make_ticket(airports, price, departure="01T04:00:00"):
        flight_leg = leg(airports, f"2024-04-{departure}", "2024-04-01T10:00:00")
        return itinerary(flight_leg, price=str(price))

    departures = {"WWW": "01T11:59:59", "XXX": "01T12:00:00"}
    departures |= {"YYY": "02T10:00:00", "ZZZ": "02T10:00:01"}
    through_tickets = [make_ticket(f"AAA {code}", 500) for code in departures]
    onward_tickets = [
        make_ticket(f"HUB {code}", 450, departure)
        for code, departure in departures.items()
    ]
    history = [
        snapshot(1, make_ticket("AAA HUB", 100), *through_tickets, *onward_tickets)
    ]
    expected = [(code, 500, 550, "HUB", -50) for code in ("XXX", "YYY")]
    columns = "destination through_price split_price via_airport saving"
    worked("self_transfer_savings", columns, expected, snapshot_history=history)


def test_hidden_city_requires_first_stop_and_strictly_lower_fare(worked):
    prices = table(
        *[make_fare(300, route=f"AAA {code}") for code in ("HUB", "TWO", "TIE")],
        make_fare(200, layover="HUB, TWO", num_stops=2),
        make_fare(200, route="AAA YYY", layover="HUB", num_stops=1),
        make_fare(300, layover="TIE", num_stops=1),
    )
    columns = "airport direct_price through_price ticketed_to saving"
    worked(
        "hidden_city_fares",
        columns,
        [("HUB", 300, 200, "YYY", 100)],
        price_history=prices,
    )


def test_price_rank_sorts_nulls_last_and_breaks_ties(worked):
    prices = table(
        make_fare(None),
        make_fare(50, hour=9),
        make_fare(50),
        make_fare(50),
        make_fare(0),
    )
    expected = [(5, 1, 0), (3, 2, 50), (4, 3, 50), (2, 4, 50), (1, 5, None)]
    worked(
        "rank_cheapest_first",
        "id price_rank above_cheapest",
        expected,
        price_history=prices,
    )


def test_searches_match_fares_as_of_request_date(worked):
    prices = table(
        *make_fare_series({-5: 100, -2: 300, 1: 1}),
        make_fare(200, num_stops=1),
        make_fare(2, num_stops=3),
    )
    searches = [search(1), search(2, stops="direct"), search(3, stops="2stops, 1stop")]
    expected = [(1, day(0), 0, 200), (2, day(-2), 2, 300), (3, None, None, None)]
    tables = {"price_history": prices, "fare_searches": searches}
    columns = "search_id as_of age_days lowest_price"
    worked("answer_searches_from_history", columns, expected, **tables)


def test_frequent_routing_threshold_is_one_per_thousand_rows(worked):
    prices = table(
        *[make_fare(None)] * 2996,
        *[make_fare(1, layover="HUB")] * 3,
        make_fare(1, layover="RARE"),
    )
    expected = [("", 2996, 3000), ("HUB", 3, 3000)]
    columns = "layover estimated_rows total_rows"
    worked("approx_frequent_routings", columns, expected, price_history=prices)


def test_fare_lifetimes_right_censor_last_price_period(worked):
    prices = table(
        *make_fare_series({0: 100, 1: 100, 2: 120, 3: 120}, flight="a"),
        *make_fare_series({0: 100, 4: 90}, flight="b"),
        *make_fare_series({0: 100, 4: 100}, flight="c"),
    )
    expected = [(2, 3, 1, 1, 2 / 3), (4, 2, 1, 0, 1 / 3)]
    worked(
        "fare_lifetimes",
        "days at_risk changed rose survival",
        expected,
        price_history=prices,
    )


def test_sale_requires_five_comparisons_with_at_least_half_discounted(worked):
    prices_by_day = {
        7: [90, 90, 80, 91, 100, 100],
        8: [50] * 5,
        9: [50] * 4,
        10: [90, 90, 91, 91, 91],
    }
    prices = table(
        *[
            make_fare(price, fetch_day, str(flight))
            for current_day, day_prices in prices_by_day.items()
            for flight, current_price in enumerate(day_prices)
            for fetch_day, price in (
                (current_day - 7, 100),
                (current_day, current_price),
            )
        ]
    )
    columns = "sale_start sale_end comparisons cuts routes mean_cut_percent"
    expected = [(day(7), day(8), 11, 8, 1, 36.25)]
    worked("detect_carrier_sales", columns, expected, price_history=prices)


def test_plan_next_searches_includes_every_trip(worked):
    prices = table(
        make_fare(100, -60, route="AAA old"),
        make_fare(100),
        make_fare(100, route="AAA Z-Z"),
    )
    expected = [("old", 1, 61, True), ("Z-Z", 2, 1, False), ("ZZZ", 3, 1, True)]
    columns = "to_entity_id priority age_days is_sendable"
    worked("plan_next_searches", columns, expected, price_history=prices)
