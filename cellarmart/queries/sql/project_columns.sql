SELECT regionid AS RegionID, regionname AS RegionName FROM wines
