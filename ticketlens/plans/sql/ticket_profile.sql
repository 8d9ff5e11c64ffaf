SELECT region_schema, id, gender, birthday, age, nationality, region_of_residence, is_returning_athlete,
       is_returning_athlete_to_city, is_gym_affiliate, gym_affiliate, gym_affiliate_location
FROM profile_clean
