"""Expected output schemas (column names and types) that consumers of each built-in query rely on."""

COLUMNS = {
    "listings_csv_round_trip": """
        id string, listing_url string, last_scraped string, name string, description string, host_id bigint,
        host_since string, host_is_superhost string, host_response_rate string, host_acceptance_rate string,
        host_listings_count bigint, host_total_listings_count bigint, host_identity_verified string,
        neighbourhood_cleansed string, neighbourhood_group_cleansed string, latitude string, longitude string,
        property_type string, room_type string, accommodates bigint, bathrooms double, bathrooms_text string,
        bedrooms double, beds double, amenities string, price string, minimum_nights bigint, maximum_nights bigint,
        availability_365 bigint, number_of_reviews bigint, number_of_reviews_ltm bigint, number_of_reviews_l30d bigint,
        estimated_occupancy_l365d bigint, estimated_revenue_l365d double, review_scores_rating double,
        review_scores_accuracy double, review_scores_cleanliness double, review_scores_checkin double,
        review_scores_communication double, review_scores_location double, review_scores_value double,
        instant_bookable string, calculated_host_listings_count bigint, reviews_per_month double""",
    "parse_incident_pages": """
        page_id bigint, position int, feed string, cmplnt_num string, cmplnt_fr_dt string, cmplnt_fr_tm string,
        ofns_desc string, law_cat_cd string, boro_nm string, latitude string, longitude string""",
    "ingest_incident_feeds": """
        cmplnt_num string, cmplnt_fr_dt string, cmplnt_fr_tm string, ofns_desc string, law_cat_cd string,
        boro_nm string, latitude string, longitude string""",
    "snapshot_catalog": "market string, file_name string, snapshot_date string",
    "resolve_snapshots": """
        request_id bigint, market string, file_name string, target_date date, snapshot_date string, url string,
        status string""",
    "conform_incident_extract": """
        report_no string, crime_date timestamp_ntz, ofns_desc string, law_cat_cd string, boro_nm string,
        crime_latitude double, crime_longitude double""",
    "parse_listing_fields": """
        id string, price double, latitude double, longitude double, host_response_rate double,
        host_acceptance_rate double, host_is_superhost double, host_identity_verified double, instant_bookable double,
        amenity_count int""",
    "clean_listings": """
        id string, listing_url string, name string, description string, host_id string, host_since string,
        host_is_superhost double, host_response_rate double, host_acceptance_rate double, host_listings_count bigint,
        host_total_listings_count bigint, host_identity_verified double, neighbourhood_cleansed string,
        neighbourhood_group_cleansed string, latitude double, longitude double, property_type string, room_type string,
        accommodates bigint, bathrooms double, bathrooms_text string, bedrooms double, beds double, amenities string,
        amenity_count int, price double, minimum_nights bigint, maximum_nights bigint, availability_365 bigint,
        number_of_reviews bigint, number_of_reviews_ltm bigint, number_of_reviews_l30d bigint,
        estimated_occupancy_l365d bigint, estimated_revenue_l365d double, review_scores_rating double,
        review_scores_accuracy double, review_scores_cleanliness double, review_scores_checkin double,
        review_scores_communication double, review_scores_location double, review_scores_value double,
        instant_bookable double, calculated_host_listings_count bigint, reviews_per_month double""",
    "clean_calendar": """
        listing_id string, date date, calendar_price double, is_available double, is_weekend int,
        minimum_nights bigint""",
    "clean_stations": """
        station_id bigint, stop_name string, line string, subway_latitude double, subway_longitude double""",
    "clean_incidents": """
        cmplnt_num string, crime_date timestamp_ntz, crime_latitude double, crime_longitude double,
        ofns_desc_std string, law_cat_cd_std string, violent_crime_flag int, property_crime_flag int, felony_flag int,
        misdemeanor_flag int, violation_flag int""",
    "validate_inputs": "table_name string, outcome string, row_count bigint",
    "calendar_aggregate": """
        listing_id string, calendar_days bigint, calendar_avg_price double, calendar_median_price double,
        calendar_min_price double, calendar_max_price double, calendar_price_std double, calendar_available_days bigint,
        calendar_minimum_nights_median double, calendar_price_volatility double, calendar_unavailable_days bigint,
        calendar_available_rate double, calendar_weekend_avg_price double, calendar_weekday_avg_price double,
        weekend_price_premium double""",
    "review_aggregate": """
        listing_id string, reviews_in_window bigint, first_review_in_window date, last_review_in_window date,
        unique_reviewers_in_window bigint, reviews_last_90d bigint, reviews_last_180d bigint, reviews_last_365d bigint,
        days_since_last_review_in_window bigint""",
    "transit_features": """
        id string, distance_to_nearest_subway_km double, subway_stations_within_500m bigint,
        subway_stations_within_1000m bigint""",
    "incident_features": """
        id string, crime_count_500m bigint, crime_count_1000m bigint, violent_crime_count_1000m bigint,
        property_crime_count_1000m bigint, felony_count_1000m bigint, misdemeanor_count_1000m bigint,
        violation_count_1000m bigint, crime_intensity_log_1000m double""",
    "nearest_incident_distance": "id string, nearest_incident_km double, nearest_violent_incident_km double",
    "station_catchments": """
        station_id bigint, subway_latitude double, subway_longitude double, listings_within_500m bigint,
        listings_within_1000m bigint, incidents_within_500m bigint, incidents_within_1000m bigint""",
    "listing_density_clusters": "id string, cluster_id int, role string",
    "peer_quantiles": """
        id string, comparison_group string, group_price_q25 double, group_price_q75 double, group_rating_q75 double,
        group_rating_median double, group_value_median double, group_location_median double,
        group_subway_distance_median double, group_crime_intensity_median double""",
    "value_labels": """
        id string, has_enough_reviews boolean, hidden_gem_label int, overpriced_trap_label int,
        consumer_value_class int""",
    "cheapest_peer_quartile": "id string, comparison_group string, effective_price double, group_price_q25 double",
    "nearest_comparables": """
        id string, effective_price double, comparable_count bigint, comparable_ids string, farthest_km double,
        comparable_price double, price_ratio double""",
    "monthly_market_trends": """
        neighbourhood_cleansed string, neighbourhood_group_cleansed string, month date, listing_count bigint,
        available_rate double, median_price double, matched_listings bigint, price_ratio double, review_count bigint""",
    "quality_report_early": "section string, field string, item string, value double",
    "quality_report_final": "section string, field string, item string, value double",
    "integration_summary": """
        listings_loaded bigint, listings_cleaned bigint, calendar_rows_window bigint, reviews_rows_window bigint,
        crime_rows_window bigint, final_rows bigint, final_columns int, listings_with_calendar bigint,
        listings_with_calendar_pct double, listings_with_reviews bigint, listings_with_reviews_pct double,
        class_0_count bigint, class_1_count bigint, class_2_count bigint""",
    "missing_summary": "field string, missing_count bigint, missing_pct double",
    "top_missing_columns": "rank int, column_name string, missing_count bigint, missing_pct double",
    "summary_stats": """
        field string, value_count bigint, mean double, std double, min double, q25 double, median double, q75 double,
        max double""",
    "feature_histograms": "feature string, bin int, bin_low double, bin_high double, listing_count bigint",
    "price_box_stats": """
        dimension string, group_value string, listing_count bigint, q25 double, median double, q75 double,
        whisker_low double, whisker_high double, outlier_count bigint""",
    "capacity_price_hexbin": """
        hex_x int, hex_y int, centre_accommodates double, centre_price double, listing_count bigint""",
    "correlation_matrix": "feature_a string, feature_b string, pair_count bigint, correlation double",
    "price_relationship_points": "id string, feature string, feature_value double, effective_price double",
    "neighbourhood_summary": """
        neighbourhood_cleansed string, neighbourhood_group_cleansed string, listing_count bigint,
        median_effective_price double, median_rating double, median_subway_distance double,
        median_calendar_available_rate double, median_reviews_in_window double, median_crime_intensity double""",
    "top_neighbourhoods": """
        ranking string, rank int, neighbourhood_cleansed string, neighbourhood_group_cleansed string,
        listing_count bigint, median_effective_price double""",
    "cluster_candidates": """
        id string, latitude double, longitude double, undervalued_candidate int, undervalued_cluster int""",
    "select_predictors": """
        id string, log_effective_price double, room_type string, property_type string, accommodates bigint,
        bedrooms double, beds double, bathrooms double, amenity_count int, minimum_nights bigint, maximum_nights bigint,
        neighbourhood_cleansed string, neighbourhood_group_cleansed string, latitude double, longitude double,
        distance_to_nearest_subway_km double, subway_stations_within_500m bigint, subway_stations_within_1000m bigint,
        crime_intensity_log_1000m double, violent_crime_count_1000m bigint, property_crime_count_1000m bigint,
        host_is_superhost double, host_response_rate double, host_acceptance_rate double, review_scores_rating double,
        review_scores_cleanliness double, review_scores_location double, review_scores_value double,
        number_of_reviews bigint, reviews_in_window bigint, calendar_available_rate double,
        calendar_price_volatility double, weekend_price_premium double""",
    "assign_folds": "id string, fold int, is_holdout boolean",
    "fit_preprocessing": """
        predictor string, kind string, fill_number double, mean double, scale double, fill_text string,
        category_count bigint""",
    "feature_matrix": "id string, feature string, is_holdout boolean, value double",
    "ridge_coefficients": "feature string, coefficient double",
    "ridge_out_of_fold": "id string, fold int, log_effective_price double, predicted_log_price double",
    "score_listings": """
        id string, effective_price double, log_effective_price double, review_scores_rating double,
        has_enough_reviews boolean, predicted_log_price double, predicted_price double, price_residual_log double,
        price_gap double, undervaluation_ratio double, undervalued_candidate int""",
    "prediction_errors_by_segment": """
        dimension string, segment string, listing_count bigint, mae double, rmse double, r2 double""",
    "rule_and_model_agreement": """
        neighbourhood_group_cleansed string, consumer_value_class int, undervalued_candidate int, listing_count bigint,
        median_undervaluation_ratio double""",
    "cluster_summary": """
        cluster_id int, number_of_listings bigint, median_effective_price double, median_predicted_price double,
        median_undervaluation_ratio double, median_rating double, most_common_neighbourhoods string,
        median_subway_distance double, median_crime_intensity double""",
    "top_clusters": """
        rank int, cluster_id int, number_of_listings bigint, most_common_neighbourhoods string,
        median_effective_price double, median_predicted_price double, median_undervaluation_ratio double""",
    "dashboard_overview": """
        listings_shown bigint, flagged_deals bigint, median_observed_price double, median_predicted_price double,
        median_discount double""",
    "recommendation_scores": """
        id string, discount_pct double, review_evidence_score_raw double, rating_score_raw double,
        transit_score_raw double, recommendation_score double, display_name string""",
    "default_search": """
        id string, neighbourhood_group_cleansed string, room_type string, effective_price double,
        predicted_price double, review_scores_rating double, number_of_reviews bigint, discount_pct double,
        recommendation_score double, price_cap bigint""",
    "top_recommendations": """
        rank int, id string, display_name string, neighbourhood_group_cleansed string, neighbourhood_cleansed string,
        room_type string, effective_price double, predicted_price double, price_gap double, discount_pct double,
        review_scores_rating double, number_of_reviews bigint, reviews_in_window bigint,
        distance_to_nearest_subway_km double, crime_intensity_log_1000m double, undervaluation_ratio double,
        recommendation_score double, undervalued_candidate int, undervalued_cluster int""",
    "map_points": """
        id string, latitude double, longitude double, display_name string, effective_price double, discount_pct double,
        recommendation_score double, candidate_color int, centre_latitude double, centre_longitude double""",
    "borough_discount": """
        neighbourhood_group_cleansed string, median_discount double, median_price double, listings bigint, rank int""",
    "room_type_price_boxes": """
        room_type string, listing_count bigint, q25 double, median double, q75 double, whisker_low double,
        whisker_high double, outlier_count bigint, axis_max double""",
    "explain_price_estimates": """
        id string, undervalued_candidate int, predicted_price double, base_price double, listing_factor double,
        location_factor double, transit_factor double, crime_factor double, host_factor double, review_factor double,
        calendar_factor double, top_predictor string, top_factor double""",
    "cheapest_bookable_stays": """
        id string, nights int, undervalued_candidate int, stay_count bigint, check_in date, total_price double,
        stay_ratio double""",
    "deal_hotspots": """
        id string, nearby_listings bigint, nearby_candidates bigint, deal_lift double, z_score double, zone_id int""",
    "saved_search_overview": """
        search_id bigint, listings_shown bigint, flagged_deals bigint, median_observed_price double,
        median_predicted_price double, median_discount double""",
    "saved_search_recommendations": """
        search_id bigint, rank int, id string, display_name string, effective_price double, discount_pct double,
        recommendation_score double""",
    "facet_values": "search_id bigint, facet string, facet_value string, position int",
    "listing_lookup": """
        search_id bigint, id string, display_name string, neighbourhood_cleansed string,
        neighbourhood_group_cleansed string, room_type string, effective_price double, predicted_price double,
        price_gap double, recommendation_score double, review_scores_rating double,
        distance_to_nearest_subway_km double""",
    "upsert_incidents": """
        cmplnt_num string, cmplnt_fr_dt string, cmplnt_fr_tm string, ofns_desc string, law_cat_cd string,
        boro_nm string, latitude string, longitude string, action string""",
    "refresh_incident_features": """
        id string, crime_count_500m bigint, crime_count_1000m bigint, violent_crime_count_1000m bigint,
        property_crime_count_1000m bigint, felony_count_1000m bigint, misdemeanor_count_1000m bigint,
        violation_count_1000m bigint, crime_intensity_log_1000m double, previous_count_1000m bigint, changed boolean""",
}

# Queries that return rows per model table field: query name -> (field name column, expected fields).
FIELDS = {
    "missing_summary": (
        "field",
        """price, effective_price, review_scores_rating, review_scores_value, review_scores_location,
        distance_to_nearest_subway_km, calendar_available_rate, crime_count_1000m, violent_crime_count_1000m,
        crime_intensity_log_1000m, log_effective_price, predicted_log_price, predicted_price, price_residual_log,
        price_gap, undervaluation_ratio, undervalued_candidate, undervalued_cluster, host_response_rate,
        host_acceptance_rate, bedrooms, beds, bathrooms""",
    ),
    "summary_stats": (
        "field",
        """price, effective_price, review_scores_rating, distance_to_nearest_subway_km, calendar_available_rate,
        crime_count_1000m, crime_intensity_log_1000m, log_effective_price, predicted_price, price_gap,
        undervaluation_ratio""",
    ),
    "correlation_matrix": (
        "feature_a",
        """effective_price, log_effective_price, accommodates, bedrooms, beds, bathrooms, amenity_count,
        review_scores_rating, review_scores_value, review_scores_cleanliness, calendar_available_rate,
        calendar_price_volatility, weekend_price_premium, reviews_in_window, distance_to_nearest_subway_km,
        subway_stations_within_500m, crime_intensity_log_1000m, host_response_rate, host_acceptance_rate""",
    ),
    "price_relationship_points": (
        "feature",
        """distance_to_nearest_subway_km, review_scores_rating, crime_intensity_log_1000m""",
    ),
}
